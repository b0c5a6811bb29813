"""Compacted tables give the same results and let runs skip other companies."""

from pyspark.sql import functions as F

from ledgerlens.plans import compaction
from ledgerlens.sources.landed import Landed, LandedOf
from tests.conftest import landed_tables, ts


def rows_read(frame):
    """Rows that the scan of a plain filter query handed on, after skipping row groups."""
    execution = frame._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    plan = execution.executedPlan()
    while plan.children().size():
        plan = plan.children().apply(0)
    return plan.metrics().apply("numOutputRows").value()


def test_one_company_skips_the_row_groups_of_others(spark, scratch):
    at = [ts("2026-05-01T00:00:00"), ts("2026-06-01T00:00:00")]
    names = [f"CIK{i * 7 % 997:010d}.json" for i in range(997)]
    files = [{"file_name": n, "landed_at": t, "body": f"{n} {t} " + n[5:13] * 40} for n in names for t in at]
    base = landed_tables(spark, scratch, submission_docs=files)
    out = compaction.compacted(spark, base, row_group_bytes=20_000)
    table = Landed(spark, out).submission_docs
    assert table.count() == 997 and {r.landed_at for r in table.select("landed_at").distinct().collect()} == {at[1]}
    wanted = spark.createDataFrame([("0000000500",)], "cik string")
    one = LandedOf(spark, out, Landed(spark, out), wanted).submission_docs
    assert [r.file_name for r in one.collect()] == ["CIK0000000500.json"]
    assert rows_read(one) <= 250


def test_many_companies_are_joined(spark, scratch, monkeypatch):
    from ledgerlens.sources import landed

    monkeypatch.setattr(landed, "NAMED", 2)
    at = ts("2026-05-01T00:00:00")
    base = landed_tables(spark, scratch, fact_docs=[{"file_name": f"CIK{i:010d}.json", "landed_at": at, "body": "{}"} for i in range(9)])
    wanted = spark.range(5).select(F.lpad(F.col("id").cast("string"), 10, "0").alias("cik"))
    assert LandedOf(spark, base, Landed(spark, base), wanted).fact_docs.count() == 5
