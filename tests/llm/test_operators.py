"""Training-data operators against brute force, exact round trips and held-out accuracy.

All texts, labels and vectors are made up for the tests.
"""

import gzip
import hashlib
import json
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm import queries
from courtline.llm.boilerplate import drop_boilerplate_lines
from courtline.llm.decontamination import find_benchmark_passages
from courtline.llm.fixity import audit_replicas, read_warc_records
from courtline.llm.language_id import fit_language_model, identify_languages
from courtline.llm.licenses import scan_licenses
from courtline.llm.packing import pack_documents, plan_sequences
from courtline.llm.sharding import balanced_shards
from courtline.llm.topk_search import quantized, top_k_inner_products
from courtline.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.conftest import data_root

SYLLABLES = {"aa": "ka to mi ne ru so".split(), "bb": "schu grol ficht emp zwar".split(), "cc": "oui eau elle que aille".split()}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


# --- top-k search

@pytest.mark.parametrize("size,high", [(64, 300), (3, 2), (7, 2 ** 29)])
def test_top_k_equals_all_products(spark, size, high):
    rng = np.random.default_rng(size)
    vectors = rng.integers(-high, high, (700, size))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[3], (9000, None), (9001, []), (None, rows[0][1]), (9003, [1] * (size + 1))],
                                  "vec_id long, vector array<long>")
    got = top_k_inner_products(table, F.col("vec_id") % 50 == 0, 10).collect()
    want = []
    for i in range(0, 700, 50):
        scores = [sum(int(a) * int(b) for a, b in zip(vectors[i], v)) for v in vectors]
        best = sorted((j for j in range(700) if j != i), key=lambda j: (-scores[j], j))[:10]
        want += [(i, n, j, scores[j]) for n, j in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_quantized_and_few_vectors(spark):
    table = spark.createDataFrame([(0, [0.5, -0.0001]), (1, [float("nan"), 1.0]), (2, [None, 1.0]), (3, None), (4, [1.0, 1.0])],
                                  "vec_id long, e array<float>").select("vec_id", quantized("e").alias("vector"))
    assert [r.vector for r in table.orderBy("vec_id").collect()] == [[512, -1], None, None, None, [1024, 1024]]
    assert [tuple(r) for r in top_k_inner_products(table, F.lit(True), 10).orderBy("query_id").collect()] == [
        (0, 1, 4, 511 * 1024), (4, 1, 0, 511 * 1024)]
    assert top_k_inner_products(table.where("false"), F.lit(True)).collect() == []


# --- benchmark passages

def test_passages_equal_naive_search(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(6)] + ["É", "naïve"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 4, 6, 9])))) for i in range(5, 12)]
    items += [(1, None), (2, "..."), (None, "w1 w2"), (5, "w5 w5 w5 w5")]
    docs = [(i, ", ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 5, 60, 300]))).upper(), "x") for i in range(60)]
    docs += [(100, None, None), (101, "", "x"), docs[3]]
    found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string, items string"),
                                    spark.createDataFrame(items, "item_id long, text string"), window=4, block_bytes=150)

    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    want = []
    for i, text, _ in docs:
        ws, hit, ids = words(text), set(), set()
        for item, item_text in items:
            iw = words(item_text)
            n = min(4, len(iw))
            for a in range(len(iw) - n + 1 if iw and item is not None else 0):
                for b in range(len(ws) - n + 1):
                    if ws[b:b + n] == iw[a:a + n]:
                        hit |= set(range(b, b + n))
                        ids.add(str(item))
        want.append((i, len(ws), sorted(hit), sorted(ids)))
    got = [(r.doc_id, r.n_words, [n for s in r.spans for n in range(s.start, s.stop)], r["items"]) for r in found.collect()]
    assert sorted(got) == sorted(want)


# --- boilerplate lines

def test_boilerplate_lines(spark):
    rows = [(i, "a", f"Menu \nstory {i}\n\nMenu") for i in range(9)] + [(9, "a", None), (10, "b", "Menu\nx"), (11, None, "Menu")]
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in drop_boilerplate_lines(pages, 0.5, 3).collect()}
    assert got == {**{i: (f"story {i}\n", 2) for i in range(9)}, 9: (None, 0), 10: ("Menu\nx", 0), 11: ("Menu", 0)}
    assert drop_boilerplate_lines(pages.where("false")).collect() == []


def test_line_on_a_twelfth_of_the_pages_is_boilerplate(spark):
    rows = [(i, "a", f"story {i}" + "\nMenu" * (i % 12 == 0) + "\nquoted" * (i % 30 == 0)) for i in range(240)]
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string")
    lines = [line for r in drop_boilerplate_lines(pages).collect() for line in r.text.split("\n")]
    assert (lines.count("Menu"), lines.count("quoted"), len(lines)) == (0, 8, 248)


# --- languages and toxicity

def test_held_out_languages(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, rng.randint(8, 60)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=600))]
    rows += [(1000, None, "aa"), (1001, "12 + 3 = ...", "aa"), (1002, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, fit_language_model(docs.where("doc_id % 3 != 0"))).collect()
    held = [r for r in found if r.doc_id % 3 == 0 and r.doc_id < 1000]
    assert sum(r.lang == r.lang_pred for r in held) > 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in found)
    assert {(r.lang_pred, r.score, r.ambiguous) for r in found if r.doc_id >= 1000} == {("und", 0.0, True)}
    unknown = identify_languages(docs, fit_language_model(docs.where("false"))).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in unknown] == ["und"]


def test_held_out_toxicity(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        words = sentence(rng, "aa", rng.randint(40, 200)).split()
        toxic = i % 4 == 0
        for _ in range(5 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["blockhead", "dumbbell", "nitwitted"]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], "doc_id long, text string, toxic int")
    found = score_toxicity(docs, fit_toxicity_model(docs.where("doc_id % 5 != 0"))).collect()
    held = [r for r in found if r.doc_id % 5 == 0 and r.toxic is not None]
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in held) > 0.95 * len(held)
    assert all(0 <= r.score < 0.5 for r in found if r.doc_id >= 5000)
    assert {r.score < 1e-9 for r in score_toxicity(docs, fit_toxicity_model(docs.where("toxic = 0"))).collect()} == {True}


def test_toxic_stems_with_common_endings(spark):
    rng = random.Random(6)
    endings = ["schugrol", "fichtemp", "zwarschu", "empficht", "grolzwar"]
    rows = []
    for i in range(900):
        words = sentence(rng, "bb", rng.randint(40, 200)).split()
        for _ in range(5 * (i % 4 == 0)):
            words.insert(rng.randrange(len(words)), "quarz" + rng.choice(endings))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = score_toxicity(docs, fit_toxicity_model(docs.where("doc_id % 5 != 0"))).where("doc_id % 5 = 0").collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in found) > 0.95 * len(found)


# --- shards

def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(4)
    rows = [(i * 3, "é" * int(rng.paretovariate(1.2))) for i in range(3000)] + [(7, None), (7, None)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), 8).orderBy("doc_id", "slot").collect()
    assert [r.size for r in got if r.doc_id != 7] == [2 * len(t) + 1 for i, t in sorted(rows[:3000])]
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    total, largest = sum(r.size for r in got), max(r.size for r in got)
    for shard in range(8):
        held = [r for r in got if r.shard == shard]
        assert [r.slot for r in held] == list(range(len(held)))
        assert abs(sum(r.size for r in held) - total / 8) <= largest
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string")).collect() == []


# --- packing

def test_plan_places_every_piece_once():
    rng = random.Random(5)
    for capacity in (10, 64, 1024):
        lengths = {rng.randint(1, capacity): rng.randint(1, 400) for _ in range(min(capacity, 300))}
        used, placed = {}, dict.fromkeys(lengths, 0)
        for length, first, n, copies, sequence, offset in plan_sequences(lengths, capacity):
            assert first == placed[length] and n % copies == 0
            placed[length] += n
            for i in range(n):
                used.setdefault(sequence + i // copies, []).append((offset + i % copies * length, length))
        assert placed == lengths and sorted(used) == list(range(len(used)))
        for pieces in used.values():
            ends = [0, *(a + b for a, b in sorted(pieces))]
            assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity
        least = -(-sum(a * b for a, b in lengths.items()) // capacity)
        assert len(used) <= max(least, sum(n for x, n in lengths.items() if 2 * x > capacity)) * 1.05 + 1


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    texts = spark.read.parquet(os.path.join(data_root(), "sf0.001", "documents.parquet")).select("doc_id", "text").collect()
    texts = {r.doc_id: r.text for r in texts} | {
        -1: None, -2: "", -3: "a  b \n \n c   \t", -4: "<|endoftext|> it's 12½ ǅ 漢字 🙂 x  y", -5: "word " * 3000}
    pieces = pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), capacity=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert all(p.length == 256 for p in own[1:]) and (len(own) == 1) == (len(ids) <= 256)
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


# --- replicas

def test_audit_finds_each_fault(spark):
    rows = {(r, f, o): f"{f}{o}" for r in "abc" for f in ("x", "y") for o in range(0, 3_000_000, 30_000)}
    rows["b", "x", 60_000] = "changed"
    del rows["c", "y", 2_970_000]
    rows["a", "y", 2_970_001] = "more"
    for r in "abc":
        rows[r, "x", 990_000] = r
    records = spark.createDataFrame([(*k, v) for k, v in rows.items()] * 2 + [("a", None, 0, "z"), (None, "x", 0, "z")],
                                    "replica string, file string, offset long, digest string")
    got = sorted((r.file, r.offset, r.replica, r.fault) for r in audit_replicas(records).collect())
    assert got == [("x", 60_000, "b", "altered"), *[("x", 990_000, r, "disputed") for r in "abc"],
                   ("y", 2_970_000, "c", "missing"), ("y", 2_970_001, "a", "extra")]
    assert audit_replicas(records.where("false")).collect() == []


@pytest.mark.parametrize("pack", [bytes, lambda record: gzip.compress(record, mtime=0)])
def test_warc_records_after_damage(spark, tmp_path, pack):
    records = [pack(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b))
               for b in (b"one", b"WARC/1.0\r\nnested", b"", b"x" * 200_000)]
    damaged = records[1][:12] + b"\xff\xff" + records[1][14:]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc").write_bytes(records[0] + damaged + records[2] + records[3])
    (tmp_path / "c.warc").write_bytes(b"")
    got = {}
    for r in read_warc_records(spark, str(tmp_path)).orderBy("offset").collect():
        got.setdefault(r.file[-6], []).append((r.offset, r.digest))
    starts = np.cumsum([0, *map(len, records[:3])]).tolist()
    want = list(zip(starts, [hashlib.sha256(r).hexdigest() for r in records]))
    assert got["a"] == want and set(want) - set(got["b"]) == {want[1]} and "c" not in got


# --- licences

def test_licenses_and_inheritance(spark):
    files = [("LICENSE", "Released under the MIT License.\n" + "words that follow " * 50), ("main.c", "int main"),
             ("lib/COPYING.txt", "Licensed under the Apache License, Version 2.0"), ("lib/a/b/c.c", "x"), ("libs/d.c", None),
             ("lib/own.c", "long text " * 500 + "\n# This work is licensed under the GNU General Public License, version 3."),
             ("lib/vague.c", "no license is mentioned by name here, just a long and vague remark"), (None, "x")]
    table = spark.createDataFrame([*files, files[1]], "path string, text string")
    got = sorted(((r.path or "", r.license, r.declared_in) for r in scan_licenses(table).collect()))
    assert got == [("", "MIT", ""), ("LICENSE", "MIT", "LICENSE"), ("lib/COPYING.txt", "Apache-2.0", "lib/COPYING.txt"),
                   ("lib/a/b/c.c", "Apache-2.0", "lib/"), ("lib/own.c", "GPL-3.0", "lib/own.c"),
                   ("lib/vague.c", "Apache-2.0", "lib/"), ("libs/d.c", "MIT", ""), ("main.c", "MIT", ""), ("main.c", "MIT", "")]
    assert [r.license for r in scan_licenses(table.where("path = 'main.c'")).collect()] == [None, None]


# --- digests of the jobs

def test_shard_and_piece_checksums(spark):
    base = os.path.join(data_root(), "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in queries.document_shards(spark, base).collect()} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    assert json.loads(queries.packed_documents(spark, base).agg(F.to_json(F.struct(F.sum("length").alias("n")))).first()[0])["n"] > 0
