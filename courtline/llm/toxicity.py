"""Toxicity by compression distance: which of two dictionaries shortens a text more.

A Zstandard dictionary of signs of toxic text and one of signs of ordinary text compress every
window of a document; the difference of the two lengths shows toxic passages. A sign is a word, or
the piece of it that tells, such as a stem that takes many endings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.samples import bounded_sample
from courtline.llm.tables import in_small_batches, stored

#: A sign saves bytes only where it first occurs in a window, so windows are short.
WINDOW_BYTES = 250
#: Letters of the shortest sign, as long as a match, and the standard deviations it must stand out by.
PIECE, LEAST_LEVEL = 6, 5
_LETTERS = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, and the weights that turn window lengths into a score."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.minimum(-(_with_constant(features) @ self.weights), 700)))


def fit_toxicity_model(labelled: DataFrame, rows_per_label: int = 6000, most_signs: int = 400,
                       id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train both dictionaries and the threshold on at most about ``rows_per_label`` texts a label.

    Rows without a text or with a label other than 0 and 1 are left out. Unless both labels occur
    there is nothing to learn, and every text scores 0.
    """
    rows = in_small_batches(labelled).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("toxic"))
    sample = stored(bounded_sample(rows.where("text is not null and toxic in (0, 1)"), "id", "toxic", rows_per_label),
                    "labelled")
    if sample.select("toxic").distinct().count() < 2:
        return ToxicityModel(b" " * 8, b" " * 8, np.array([0, 0, 0, 0, -700.0]))
    counts = stored(_word_counts(sample), "words")
    toxic = _dictionary(counts, "in_toxic", "in_ordinary", most_signs)
    ordinary = _dictionary(counts, "in_ordinary", "in_toxic", most_signs)
    measured = sample.mapInPandas(_measure(toxic, ordinary), "toxic int, features array<double>").toPandas()
    features, labels = np.array(measured["features"].tolist()), measured["toxic"].to_numpy(float)
    return ToxicityModel(toxic, ordinary, _fit_threshold(features, labels))


def _word_counts(sample: DataFrame) -> DataFrame:
    """How often each word occurs in toxic and in ordinary texts.

    Words count once for each different next word, so a text that was copied many times does not
    make its words typical.
    """
    words = F.array_compact(F.split(F.lower("text"), r"[^\p{L}]+"))
    pairs = sample.select("toxic", words.alias("w")).select("toxic", F.explode(F.arrays_zip(
        F.col("w").alias("word"), F.slice("w", F.lit(2), F.greatest(F.size("w"), F.lit(1))).alias("next")))).select(
        "toxic", "col.*").where("word != ''").distinct()
    return pairs.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("in_toxic"),
                                     F.count_if(F.col("toxic") == 0).alias("in_ordinary"))


def _dictionary(counts: DataFrame, own: str, other: str, most: int) -> bytes:
    """The signs of texts counted in ``own``, the most typical last."""
    counts = counts.select("word", F.col(own).alias("own"), F.col(other).alias("other"))
    total = tuple(counts.agg(F.sum("own"), F.sum("other")).first())
    if not all(total):
        return b" " * 8
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    pieces = F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - PIECE + 1, F.lit(1))),
                                          lambda i: padded.substr(i, F.lit(PIECE))))
    held = counts.select("word", "own", "other", F.explode(pieces).alias("piece"))
    level, stands_out = _typicality(F.col("own"), F.col("other"), total)
    telling = held.groupBy("piece").agg(F.sum("own").alias("own"), F.sum("other").alias("other")).where(
        (F.col("own") >= 3) & stands_out & (level > 3)).orderBy(F.desc(level), "piece").limit(5 * most).select("piece")
    rows = held.join(F.broadcast(telling), "piece").groupBy("word", "own", "other").agg(
        F.collect_set("piece").alias("pieces")).orderBy("word").toPandas()
    signs = _choose_signs(list(rows.itertuples(index=False, name=None)), total, most)
    # Texts hold no zero bytes, so no match runs from one sign into the next. The last bytes are not indexed.
    return "\0".join(["", *reversed(signs), "\0" * 8]).encode()


def _typicality(own, other, total: tuple[int, int]) -> tuple:
    """By how many standard deviations, and whether by a factor of three, a share is above the other one."""
    share, rest = own / total[0], (other + 0.5) / total[1]
    spread = ((own + other) / sum(total) * (1 / total[0] + 1 / total[1])) ** 0.5
    return (share - rest) / spread, share > 3 * rest


def _choose_signs(words: list[tuple], total: tuple[int, int], most: int) -> list[str]:
    """Pieces of ``words`` (word, own, other, telling pieces) that are typical, the most typical first.

    Each choice takes the words that hold it out of the count. Common endings of typical words are
    then no signs themselves, while a typical stem is one, whatever endings it takes.
    """
    holders: dict[str, set[int]] = {}
    for i, (_, _, _, pieces) in enumerate(words):
        for piece in pieces:
            holders.setdefault(piece, set()).add(i)
    sums = {piece: [sum(words[i][k] for i in held) for k in (1, 2)] for piece, held in holders.items()}
    signs: list[str] = []
    while len(signs) < most:
        levels = {piece: _typicality(*n, total) for piece, n in sums.items() if n[0] >= 3}
        level, piece = max(((z, piece) for piece, (z, stands_out) in levels.items() if stands_out), default=(0, ""))
        if level <= LEAST_LEVEL:
            break
        held = set(holders[piece])
        signs.append(_lengthened(piece, [words[i] for i in held], holders.keys()))
        for i in held:
            for other in words[i][3]:
                holders[other].discard(i)
                sums[other][0] -= words[i][1]
                sums[other][1] -= words[i][2]
    return signs


def _lengthened(sign: str, words: list[tuple], telling: Collection[str]) -> str:
    """``sign`` with the letters that most of ``words`` have next to it, as long as all its pieces are telling."""
    total = sum(own + other for _, own, other, _ in words)
    while True:
        longer: Counter[str] = Counter()
        for word, own, other, _ in words:
            padded = f" {word} "
            at = padded.find(sign)
            if at > 0:
                longer[padded[at - 1:at + len(sign)]] += own + other
            if 0 <= at < len(padded) - len(sign):
                longer[padded[at:at + len(sign) + 1]] += own + other
        fit = [(n, s) for s, n in longer.items() if 2 * n > total and s[:PIECE] in telling and s[-PIECE:] in telling]
        if not fit:
            return sign
        sign = max(fit)[1]


def _measure(toxic: bytes, ordinary: bytes) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "features": list(_features(batch["text"], toxic, ordinary))})
    return measure


def _features(texts: pd.Series, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Of each text: bytes saved by the toxic dictionary in all windows, in the best, and on average."""
    import zstandard
    # Only matches of six bytes or more count: shorter ones are noise between the dictionaries.
    # The greedy strategy looks for them at every position.
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=14, chain_log=14, search_log=4, min_match=PIECE, target_length=0,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0)
    length = []
    for words in (ordinary, toxic):
        dictionary = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        length.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress)
    out = np.zeros((len(texts), 4))
    for row, text in enumerate(texts):
        raw = (text or "").lower().encode().translate(_LETTERS)
        windows = [raw[i:i + WINDOW_BYTES] for i in range(0, len(raw), WINDOW_BYTES)]
        saved = np.array([len(length[0](w)) - len(length[1](w)) for w in windows] or [0])
        gain = np.maximum(saved, 0).sum()
        windows_read = max(1, len(windows))
        out[row] = gain / np.sqrt(windows_read), np.log1p(gain), max(saved.max(), 0), gain / windows_read
    return out


def _with_constant(features: np.ndarray) -> np.ndarray:
    return np.hstack([features, np.ones((len(features), 1))])


def _fit_threshold(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic weights, shifted so that a score of one half separates the labels best (by F1)."""
    x = _with_constant(features)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 1e-2 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1]), slope)
    level = x @ weights
    order = np.argsort(-level, kind="stable")
    f1 = 2 * np.cumsum(labels[order]) / (np.arange(1, len(labels) + 1) + labels.sum())
    f1[:-1][level[order][:-1] == level[order][1:]] = 0
    best = int(f1.argmax())
    after = level[order[best + 1]] if best + 1 < len(order) else level[order[best]] - 1
    weights[-1] -= (level[order[best]] + after) / 2
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is more likely toxic) to ``docs``, from the whole text.

    Null and empty texts get the score of a text without any sign of toxicity. A column
    ``score`` of ``docs`` is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(_features(texts, model.toxic, model.ordinary)))

    # As a deterministic function it would run again for every filter on its result.
    return in_small_batches(docs).withColumn("score", score.asNondeterministic()(F.col(text_col)))
