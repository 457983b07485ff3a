"""Near-duplicate groups against comparing every two documents in plain Python."""

import os
import random

import pytest

from courtline.llm.near_duplicates import near_duplicate_groups
from tests.conftest import data_root

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().translate(LOWER).split()
        size_here = min(size, len(words))
        sets[i] = {tuple(words[k:k + size_here]) for k in range(len(words) - size_here + 1)} if words else set()
    lowest = {i: i for i in sets}

    def root(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= percent * large:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (small + large - both):
                    x, y = sorted((root(a), root(b)))
                    lowest[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def groups(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, **settings).collect()}


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_matches_comparing_all_pairs(spark, size, percent):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    rows = []
    for family in range(25):
        base = rng.choices(vocabulary, k=rng.choice([2, 5, 30, 120, 300])) + passage * (family % 3 == 0)
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    rows += [(5000, None), (5001, ""), (5002, " \n\t"), (5003, "One"), (5004, "oNE "), (5005, "é É"), (5006, "É é")]
    assert groups(spark, rows, shingle_words=size, min_percent=percent) == brute_force(rows, size, percent)


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    from courtline.llm import near_duplicates
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", 10)
    monkeypatch.setattr(near_duplicates, "SHINGLE_BLOCK", 1000)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(90):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(100)] = f"x{rng.randrange(60)}"
        rows.append((i, " ".join(copy)))
    assert groups(spark, rows, shingle_words=3, min_percent=85) == brute_force(rows, 3, 85)


def test_many_short_texts_are_compared_in_blocks(spark, monkeypatch):
    from courtline.llm import near_duplicates
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", 50)
    dealt, deal = [], near_duplicates._in_block_pairs

    def watched(members, blocks, keep):
        dealt.append((deal(members, blocks, keep), keep[0]))
        return dealt[-1][0]

    monkeypatch.setattr(near_duplicates, "_in_block_pairs", watched)
    notice = " ".join(f"w{i}" for i in range(30))
    rows = [(i, f"{notice} {i}") for i in range(300)]
    assert groups(spark, rows, shingle_words=3, min_percent=85) == {i: (29, 0) for i in range(300)}
    cells, family = dealt[-1]
    assert family == "family"
    assert max(r["count"] for r in cells.groupBy("family", "block1", "block2").count().collect()) < 3 * 50


def test_copy_without_an_id(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(None, " ".join(words)), (7, " ".join(words)), (3, " ".join(words)), (9, " ".join([*words, "end"])), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in near_duplicate_groups(docs).collect()))
    assert got == [(0, 1, 0), (0, 56, 3), (3, 56, 3), (7, 56, 3), (9, 57, 3)]


def test_nul_belongs_to_words(spark):
    rows = [(1, "a\0b c d"), (2, "a b c d"), (3, "A\0B C D"), (4, "\0")]
    assert groups(spark, rows, shingle_words=3, min_percent=85) == {1: (1, 1), 2: (2, 2), 3: (1, 1), 4: (1, 4)}


def test_documents_table(spark):
    path = os.path.join(data_root(), "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicate_groups(docs, shingle_words=3, min_percent=85).collect()}
    assert got == brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 3, 85)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, id string, component long, n int")
    assert near_duplicate_groups(docs).collect() == []
    docs = spark.createDataFrame([(2, "a b c d e f", "x", 1, 1), (1, "a b c d e f", None, 2, 2), (2, "a b c d e f", "x", 1, 1)],
                                 docs.schema)
    assert sorted(map(tuple, near_duplicate_groups(docs).collect())) == [(1, 2, 1), (2, 2, 1), (2, 2, 1)]
