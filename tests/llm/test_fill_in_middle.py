"""Rearranged texts against Python's own regular expressions. All texts are made up."""

import hashlib
import random
import re


from courtline.llm import queries
from courtline.llm.fill_in_middle import fill_in_middle, restored_text


def plain_python(doc, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(hashlib.sha256(f"1:{doc}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", text, None, None
    form, out = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(units), form, out, len(prefix), len(middle)


def made_up_texts():
    rng = random.Random(5)
    signs = ["word", "Zwei", "é", "😀", " ", "\n", "\r\n", "\x00", "<", "P>", "S", ">", "$1", "\\", "7", "\u0301", "\u2028"]
    texts = ["".join(rng.choices(signs, k=rng.choice([0, 1, 2, 30, 400]))) for _ in range(400)]
    return [*texts, None, "", "only <M> a mark", "a" * 100_000, "a1 " * 200_000]


def test_forms_and_round_trip(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, output string, n int")
    cut = fill_in_middle(docs).withColumn("restored", restored_text())
    got = sorted(tuple(r) for r in cut.collect())
    want = sorted((i, *plain_python(i, t), t or "") for i, t, *_ in [*rows, rows[7]])
    assert got == want
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("false")).collect() == []


def test_a_text_without_an_id_is_cut_too(spark):
    docs = spark.createDataFrame([(None, "one two three")], "doc_id long, text string")
    row = fill_in_middle(docs).withColumn("restored", restored_text()).first()
    assert row.doc_id is None and row.restored == "one two three" and row.n == 5


def test_job_returns_checksums(spark, tmp_path):
    texts = made_up_texts()[:40] + [None]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in queries.documents_for_infilling(spark, str(tmp_path)).collect():
        n, form, output, *chars = plain_python(row.doc_id, texts[row.doc_id])
        assert tuple(row) == (row.doc_id, n, form, *chars, sha(output), sha(texts[row.doc_id] or ""))
