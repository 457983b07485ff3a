"""Language identification with error-correcting output codes over letter n-grams.

Every language has a codeword. One binary classifier per bit, a table of weights of n-grams,
tells the languages with a 1 there from those with a 0; the language whose codeword loses least
over all bits wins, so a few wrong bits do not change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.samples import bounded_sample
from courtline.llm.tables import in_small_batches

UNDETERMINED = "und"
#: Ranges of n-gram hashes; up to so many bits, every way to split the languages has a bit.
FEATURES, MOST_BITS = 1 << 14, 31
_LETTERS = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` is languages x bits of -1 and 1, ``trust`` how far each bit is right for each
    language, ``weights`` n-grams x bits."""

    languages: list[str]
    codes: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Weighted loss of each text (row of ``margins``) against each codeword."""
        return (self.trust * np.exp(-self.codes * margins[:, None, :])).sum(axis=2)


def _ngrams(texts: pd.Series) -> Iterator[np.ndarray]:
    """Hashed runs of three bytes of each text, lower-cased, with all but letters as spaces."""
    for text in texts:
        raw = np.frombuffer((text or "").lower().encode().translate(_LETTERS), np.uint8)
        wide = np.concatenate(([32], raw, [32])).astype(np.int32)
        grams = (wide[:-2] * 7919 + wide[1:-1] * 271 + wide[2:]) % FEATURES
        yield grams[(wide[:-2] != 32) | (wide[1:-1] != 32)]


def _codewords(languages: int) -> np.ndarray:
    """Codewords that differ in as many bits as can be; no bit is the same for all languages."""
    if languages == 1:
        return np.ones((1, 1))
    if 2 ** (languages - 1) - 1 <= MOST_BITS:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.array([splits >> i & 1 for i in range(languages)]) * 2 - 1
    rng = np.random.default_rng(0)
    drawn = [rng.integers(0, 2, (languages, MOST_BITS)) * 2 - 1 for _ in range(200)]
    drawn = [c for c in drawn if (abs(c.sum(axis=0)) < languages).all()]
    return min(drawn, key=lambda c: (c @ c.T - np.eye(languages) * 2 * MOST_BITS).max())


def fit_language_model(labelled: DataFrame, rows_per_language: int = 4000, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the classifiers on at most about ``rows_per_language`` texts of each language.

    Rows without a language or a text are left out. Without any other row the model knows no
    language, and every text is ``und``.
    """
    rows = in_small_batches(labelled).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = bounded_sample(rows.where("lang is not null and text is not null"), "id", "lang", rows_per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, grams in zip(batch["lang"], _ngrams(batch["text"])):
                totals.setdefault(lang, np.zeros(FEATURES, np.int64))
                totals[lang] += np.bincount(grams, minlength=FEATURES)
        for lang, total in totals.items():
            held = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": held, "n": total[held]})

    counted = sample.select("text", "lang").mapInPandas(count, "lang string, gram int, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if table.empty:
        return LanguageModel([], np.ones((0, 1)), np.ones((0, 1)), np.zeros((FEATURES, 1), np.float32))
    languages = sorted(table["lang"].unique())
    counts = np.full((len(languages), FEATURES), 0.5)
    np.add.at(counts, (np.searchsorted(languages, table["lang"]), table["gram"]), table["n"])
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = _codewords(len(languages))
    ones, zeros = ((codes == side).astype(float) for side in (1, -1))
    weights = (np.log((ones.T @ shares + 1e-12) / np.maximum(1, ones.sum(axis=0))[:, None])
               - np.log((zeros.T @ shares + 1e-12) / np.maximum(1, zeros.sum(axis=0))[:, None])).T

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            margins = _margins(batch["text"], weights)
            yield pd.DataFrame({"lang": batch["lang"], "margins": list(margins)})

    judged = sample.select("text", "lang").mapInPandas(judge, "lang string, margins array<double>").select(
        "lang", F.posexplode("margins").alias("bit", "margin")).groupBy("lang", "bit").agg(
        F.avg((F.col("margin") > 0).cast("int")).alias("ones"), F.avg(F.abs("margin")).alias("size")).toPandas()
    at = np.searchsorted(languages, judged["lang"]), judged["bit"]
    right, size = np.zeros(codes.shape), np.ones(codes.shape)
    right[at], size[at] = judged["ones"], judged["size"]
    right = np.where(codes > 0, right, 1 - right) + 1e-3
    return LanguageModel(languages, codes, right / right.sum(axis=1, keepdims=True),
                         (weights * 3 / np.maximum(size.mean(axis=0), 1e-9)).astype(np.float32))


def _margins(texts: pd.Series, weights: np.ndarray) -> np.ndarray:
    return np.array([weights[grams].mean(axis=0) if len(grams) else np.zeros(weights.shape[1])
                     for grams in _ngrams(texts)]).reshape(-1, weights.shape[1])


def identify_languages(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.2,
                       text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to ``docs``, from the whole text alone.

    ``score`` (0 to 1) is how much less the nearest codeword loses than the next one; below
    ``ambiguous_below`` the text is flagged. A null text or one without a letter is ``und`` with
    score 0, and ambiguous. Columns of ``docs`` with these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not model.languages:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
        losses = model.losses(_margins(texts, model.weights))
        order = np.sort(losses, axis=1)
        score = 1 - order[:, 0] / order[:, 1] if losses.shape[1] > 1 else np.ones(len(texts))
        letters = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        best = np.array(model.languages, object)[losses.argmin(axis=1)]
        return pd.DataFrame({"lang_pred": np.where(letters, best, UNDETERMINED), "score": np.where(letters, score, 0.0)})

    # As a deterministic function it would run again for every filter on its result.
    found = in_small_batches(docs).withColumn("__found", predict.asNondeterministic()(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score"),
                              "ambiguous": F.col("__found.score") < ambiguous_below}).drop("__found")
