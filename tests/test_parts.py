"""Tables stored in parts: updates write the parts they change and nothing else."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from billshift.plans.files import sync_stored_deposits
from billshift.sinks.parts import create_parts, read_parts, update_parts


def runs(target):
    """The parts that each run wrote, oldest run first."""
    return [sorted(int(p.rsplit("=", 1)[1]) for p in glob.glob(f"{run}/part=*")) for run in sorted(glob.glob(f"{target}/runs/run=*"))]


def test_update_writes_only_parts_that_change(spark, tmp_path):
    target = str(tmp_path / "bills")
    create_parts(spark.range(-5, 1000).select("id", F.lit(1).cast("decimal(20,6)").alias("deposit"), F.lit("x").alias("note")), target, "id", 100)
    change = lambda *rows: spark.createDataFrame(list(rows), "id long, deposit double")
    # 405 keeps its value, and the table has no 5000.
    changes = change((105, 2.5), (199, None), (405, 1.0), (-5, 3.0), (5000, 9.0))
    assert update_parts(changes, target, "id") == [-1, 1]
    assert update_parts(changes, target, "id") == []
    assert update_parts(change((105, 4.0)), target, "id") == [1]
    assert runs(target) == [[-1, *range(10)], [-1, 1], [1]]
    rows = {r["id"]: r for r in read_parts(spark, target).collect()}
    assert len(rows) == 1005 and read_parts(spark, target).count() == 1005
    assert {i: r["deposit"] for i, r in rows.items() if r["deposit"] != 1} == {105: 4, 199: None, -5: 3}
    assert all(r["note"] == "x" for r in rows.values()) and read_parts(spark, target).columns == ["id", "deposit", "note"]


def test_unfinished_run_and_empty_table(spark, tmp_path):
    target = str(tmp_path / "t")
    create_parts(spark.range(10).withColumn("v", F.lit(0)), target, "id", 5)
    # A run that failed before its parts were noted.
    spark.range(5).withColumn("v", F.lit(7)).write.parquet(f"{target}/runs/run=000000001-lost/part=0")
    assert read_parts(spark, target).agg(F.count("v"), F.sum("v")).first() == (10, 0)
    empty = str(tmp_path / "empty")
    create_parts(spark.range(0).withColumn("v", F.lit(0)), empty, "id")
    assert read_parts(spark, empty).count() == 0 and update_parts(spark.range(3).withColumn("v", F.lit(1)), empty, "id") == []


def test_deposit_sync_of_few_logins(spark, sf001, tmp_path):
    bills, users = spark.read.parquet(f"{sf001}/target_bills.parquet"), spark.read.parquet(f"{sf001}/target_users.parquet")
    landing = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    target = str(tmp_path / "bills")
    create_parts(bills, target, "id", 20)
    # Only the first lines of the deposit files, so about 1 % of the logins.
    few = landing.filter("kind <> 'deposits' OR line_no <= 5")
    written = sync_stored_deposits(few, users, target)
    changed = read_parts(spark, target).exceptAll(bills)
    assert written == sorted({r["id"] // 20 for r in changed.collect()}) and 0 < len(written) < len(runs(target)[0]) / 4
    assert sync_stored_deposits(few, users, target) == [] and len(runs(target)) == 2
