"""The tokenizer's vocabulary, read from a file in rank form."""

from __future__ import annotations

import base64
import os
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    import tiktoken

#: How the vocabulary's byte-level tokenizer splits text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: The vocabulary's one token outside the merges; its id follows the last rank.
END_OF_TEXT = "<|endoftext|>"


def default_ranks_file() -> str:
    """``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer of a vocabulary; call it in the worker that encodes texts."""
    import tiktoken
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: max(ranks.values()) + 1})
