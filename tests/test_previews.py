"""Previews hold the right rows, whatever the order and partitioning of their input."""

from courtline import jobs
from courtline.operators.common import preview_rows, repeatable_sample


def test_preview_is_the_start_of_all_missing_keys(spark, sf001):
    every = sorted(jobs.odds_fk_missing_keys(spark, sf001).collect())
    assert len(every) > 10
    assert jobs.missing_parent_preview(spark, sf001).collect() == every[:10]


def test_residual_sample_holds_rows_of_the_table(spark, sf0001):
    every = set(jobs.market_residuals(spark, sf0001).collect())
    sample = jobs.residual_sample(spark, sf0001).collect()
    assert len(set(sample)) == 20 and set(sample) <= every


def test_same_rows_for_every_partitioning(spark):
    rows = spark.range(500).selectExpr("id % 250 as a", "if(id % 7 = 0, null, id) as b")
    for choose in (preview_rows, repeatable_sample):
        first = choose(rows.repartition(3), ["a", "b"], 9).collect()
        assert len(first) == 9 and first == choose(rows.repartition(8, "b"), ["a", "b"], 9).collect()
    assert [r.a for r in preview_rows(rows, ["a", "b"], 4).collect()] == [0, 0, 1, 1]
    assert preview_rows(rows, ["a", "b"], 2).collect()[1].b is None


def test_empty_and_short_tables(spark):
    rows = spark.range(3)
    assert preview_rows(rows, ["id"]).count() == repeatable_sample(rows, ["id"]).count() == 3
    assert preview_rows(rows.where("id < 0"), ["id"]).isEmpty()
