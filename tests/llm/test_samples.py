"""Bounded samples of labelled rows."""

from courtline.llm.samples import bounded_sample, in_share


def test_small_labels_stay_whole_and_large_ones_are_thinned(spark):
    rows = [(i, "rare" if i % 100 == 0 else "common") for i in range(20_000)] + [(None, "rare"), (5, None)]
    table = spark.createDataFrame(rows, "doc_id long, lang string")
    drawn = {r.lang: r["count"] for r in bounded_sample(table, "doc_id", "lang", 1000).groupBy("lang").count().collect()}
    assert drawn["rare"] == 201 and 850 < drawn["common"] < 1150 and None not in drawn


def test_a_label_with_billions_of_rows_keeps_its_share(spark):
    """A wanted share far below one in a million still draws rows: here 4 of 2**22 out of 2**42."""
    ids = spark.range(1 << 22)
    count = 1 << 42
    drawn = ids.where(in_share("id", (1 << 20) * 4, count)).count()
    assert drawn <= 20 and ids.where(in_share("id", 1 << 33, 1 << 42)).count() > 7000
    assert spark.range(2_000_000).where(in_share("id", 2, 2_000_000)).count() <= 10
    assert ids.where(in_share("id", 5, 5)).count() == 1 << 22
