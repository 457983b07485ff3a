"""Token files: exact round trips, and ids equal to those of the tokenizer's own library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtline.llm import queries
from courtline.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 1000])
def test_numbers_of_all_lengths_come_back(n):
    rng = np.random.default_rng(n)
    numbers = (rng.integers(0, 2 ** 32, n) >> rng.integers(0, 32, n)).astype("<u4")
    numbers[:5] = [0, 255, 256, 65535, 2 ** 32 - 1][:n]
    control, data = encode_ranks(numbers)
    assert decode_ranks(control, data, n).tolist() == numbers.tolist()
    assert len(control) == -(-n // 4) and len(data) == sum(max(1, -(-int(x).bit_length() // 8)) for x in numbers)


def library_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [[*e.ids, 2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def made_up_docs():
    rng = random.Random(2)
    words = ["the ", "été", " 12", "\n\n", "😀", "don't ", "<|endoftext|>", "\x00", "   x"]
    docs = [(i, "".join(rng.choices(words, k=rng.choice([0, 1, 9, 300])))) for i in rng.sample(range(10_000), 300)]
    return [*docs, (None, "no id"), (None, "no id"), (-5, None), (10_001, ""), (7_777_777, "long text " * 50_000), docs[0], (docs[1][0], "other")]


def test_documents_come_back_in_order(spark, tmp_path):
    docs = made_up_docs()
    table = spark.createDataFrame([(*d, 1, b"x") for d in docs], "doc_id long, text string, start int, ids binary").repartition(5)
    write_token_files(table, str(tmp_path / "files"))
    got = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    want = {}
    for (doc, _), ids in zip(docs, library_ids([t for _, t in docs])):
        want.setdefault(doc, []).append(ids)
    start = 0
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == start and row.n_tokens == len(ids)
        want[row.doc_id].remove(ids)
        start += len(ids)
    assert not any(want.values())
    assert [r.doc_id for r in got] == sorted((d for d, _ in docs), key=lambda d: (d is not None, d))


def test_frequent_ids_take_one_byte(spark, tmp_path):
    write_token_files(spark.createDataFrame([(1, " the" * 1000)], "doc_id long, text string"), str(tmp_path / "files"))
    row = spark.read.parquet(str(tmp_path / "files" / "documents")).first()
    assert (row.n_tokens, len(row.data), len(row.control)) == (1001, 1001, 251)


def test_no_documents(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "files"))
    assert read_token_files(spark, str(tmp_path / "files")).collect() == []


def test_job_returns_checksums(spark, tmp_path):
    docs = sorted((d for d in dict(made_up_docs()).items() if d[0] is not None))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    start, want = 0, []
    for (doc, _), ids in zip(docs, library_ids([t for _, t in docs])):
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.documents_from_token_files(spark, str(tmp_path)).collect())) == want
