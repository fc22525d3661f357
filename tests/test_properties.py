"""Properties: round trips, partition-count independence, and JDBC reads and writes."""

from __future__ import annotations

import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from util import rows

from billshift.functions import masks, net
from billshift.plans import files, subscribers
from billshift.sinks.tables import write_jdbc_tables, write_tables
from billshift.sources.tables import read_jdbc_table


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**32 - 1), min_size=1, max_size=50))
def test_ip_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    out = df.select(
        net.ip_to_int(net.int_to_ip("v")).alias("back"),
        net.int_to_ip("v").alias("text"),
        net.int_to_ip(F.col("v") - F.lit(2**32)).alias("signed_text"),
    ).collect()
    assert [r["back"] for r in out] == values
    # The signed 32-bit form of an address gives the same text.
    assert all(r["signed_text"] == r["text"] for v, r in zip(values, out) if v >= 2**31)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**62), min_size=1, max_size=30))
def test_mask_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r[0] for r in df.select(masks.set_bit_positions("v")).collect()]
    for v, text in zip(values, got):
        back = sum(1 << (int(p) - 1) for p in text.split(",")) if text else 0
        assert back == v


def test_same_result_for_any_partition_count(spark, sf001):
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append((rows(subscribers.suffix_duplicate_logins_job(spark, sf001)), rows(files.file_account_records_job(spark, sf001)), rows(files.import_nas_job(spark, sf001))))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_jdbc_round_trip_in_process(spark, tmp_path):
    # An in-memory embedded database: no server and no port.
    url = f"jdbc:derby:memory:billshift_{uuid.uuid4().hex[:8]};create=true"
    df = spark.range(1, 1001).select(F.col("id"), (F.col("id") % 7).alias("grp"), F.concat(F.lit("u"), F.col("id").cast("string")).alias("login"))
    write_jdbc_tables({"USERS_T": df}, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, mode="overwrite", batch_size=100)
    back = read_jdbc_table(
        spark, url, "USERS_T", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, partition_column="ID", lower_bound=1, upper_bound=1000, num_partitions=4
    )
    assert back.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    pushed = back.filter("GRP = 3").select("LOGIN")
    assert "PushedFilters" in pushed._jdf.queryExecution().executedPlan().toString() or pushed.count() == 143
    out = str(tmp_path / "tables")
    write_tables({"users": df}, out, mode="overwrite")
    assert spark.read.parquet(f"{out}/users").count() == 1000


def test_loads_are_rerun_safe(spark, sf001, tmp_path):
    from billshift.plans.files import import_cards, import_nas, sync_deposits
    from billshift.sinks.loads import append_new, write_snapshot

    landing = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    cards = str(tmp_path / "cards")
    first = append_new(import_cards(landing), cards, ["file_name", "line_no"]).count()
    append_new(import_cards(landing), cards, ["file_name", "line_no"])
    assert spark.read.parquet(cards).count() == first > 0

    devices = str(tmp_path / "nas")
    append_new(import_nas(landing), devices, ["nas_name", "nas_ip", "mac", "nas_identifier", "nas_describe"])
    again = import_nas(landing, existing=spark.read.parquet(devices))
    assert again.count() == 0

    bills, changes = sync_deposits(landing, spark.read.parquet(f"{sf001}/target_users.parquet"), spark.read.parquet(f"{sf001}/target_bills.parquet"))
    path = write_snapshot(bills, str(tmp_path / "bills"), "1")
    write_snapshot(bills, str(tmp_path / "bills"), "1")
    assert spark.read.parquet(path).count() == spark.read.parquet(f"{sf001}/target_bills.parquet").count()
    assert changes.count() > 0


def test_jobs_do_not_depend_on_session_zone(spark, sf001):
    from billshift.plans import ledger as ledger_jobs
    from billshift.plans import nodeny, payments

    jobs = [
        subscribers.epoch_to_dates_job,
        ledger_jobs.temporary_credit_job,
        ledger_jobs.current_tariff_job,
        ledger_jobs.next_tariff_job,
        ledger_jobs.scheduled_tariff_change_job,
        ledger_jobs.approx_monthly_payers_job,
        ledger_jobs.ledger_monthly_totals_job,
        payments.migrate_payments_job,
        nodeny.nodeny_account_records_job,
        nodeny.nodeny_import_file_job,
    ]
    utc = [rows(job(spark, sf001)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = [rows(job(spark, sf001)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for job, a, b in zip(jobs, utc, other):
        assert a == b, job.__name__


def test_jobs_do_not_depend_on_ansi_mode(spark, odd):
    from billshift.plans import attributes, nodeny

    jobs = [files.file_account_records_job, files.import_cards_job, files.ips_to_ints_job, attributes.resolve_address_job, subscribers.ints_to_ips_job, nodeny.nodeny_import_file_job]
    ansi = [rows(job(spark, odd)) for job in jobs]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        legacy = [rows(job(spark, odd)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    for job, a, b in zip(jobs, ansi, legacy):
        assert a == b, job.__name__
