"""File jobs against the row-by-row versions in tests/brute.py."""

from __future__ import annotations


import brute
from util import rows, same

from billshift.plans import attributes, checks, files, subscribers
from billshift.plans.common import DEFAULT_LOAD_TIME


def test_repair_encoding(spark, base):
    assert same(rows(files.repair_encoding_job(spark, base)), brute.repair_encoding(base))


def test_file_account_records(spark, base):
    assert same(rows(files.file_account_records_job(spark, base)), brute.file_account_records(base))


def test_legacy_and_export_rules(spark, base):
    cells = brute.account_cells(base)
    want_legacy = [(c["file_name"], c["line_no"], c["registration"], brute.legacy_date(c["registration"])) for c in cells]
    assert same(rows(files.legacy_dates_job(spark, base)), want_legacy)
    want_export = [(c["file_name"], c["line_no"], c["registration"], brute.export_date(c["registration"])) for c in cells]
    assert same(rows(files.export_dates_job(spark, base)), want_export)
    want_money = [(c["file_name"], c["line_no"], c["sum"], brute.export_money(c["sum"])) for c in cells]
    assert same(rows(files.export_values_job(spark, base)), want_money)


def test_sync_deposits(spark, base):
    assert same(rows(files.sync_deposits_job(spark, base)), brute.sync_deposits(base))


def test_sync_deposits_leaves_unlisted_bills(spark, sf001):
    bills, changes = files.sync_deposits(
        spark.read.parquet(f"{sf001}/landing_lines.parquet"),
        spark.read.parquet(f"{sf001}/target_users.parquet"),
        spark.read.parquet(f"{sf001}/target_bills.parquet"),
    )
    old = spark.read.parquet(f"{sf001}/target_bills.parquet")
    untouched = bills.filter("not changed").join(old, ["id", "uid", "deposit"], "left_anti")
    assert untouched.count() == 0
    assert changes.count() == bills.filter("changed").count()


def test_import_cards(spark, base):
    load_time = DEFAULT_LOAD_TIME
    assert same(rows(files.import_cards_job(spark, base, load_time)), brute.import_cards(base, load_time))


def test_import_nas(spark, base):
    assert same(rows(files.import_nas_job(spark, base)), brute.import_nas(base))


def test_import_nas_rerun_adds_nothing(spark, sf001):
    landing = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    first = files.import_nas(landing)
    again = files.import_nas(landing, existing=first)
    assert again.count() == 0


def test_mikrotik_secrets(spark, base):
    assert same(rows(files.mikrotik_secrets_job(spark, base)), brute.mikrotik_secrets(base))


def test_ips_to_ints(spark, base):
    assert same(rows(files.ips_to_ints_job(spark, base)), brute.ips_to_ints(base))


def test_split_full_address(spark, base):
    assert same(rows(attributes.split_full_address_job(spark, base)), brute.split_full_address(base))


def test_normalize_speeds(spark, base):
    assert same(rows(attributes.normalize_speeds_job(spark, base)), brute.normalize_speeds(base))


def test_mac_conflicts(spark, base):
    assert same(rows(checks.mac_conflicts_job(spark, base)), brute.mac_conflicts(base))


def test_used_fields(spark, base):
    assert same(rows(subscribers.used_fields_job(spark, base)), brute.used_fields(base))


def test_address_dimensions_keys(spark, base):
    dims = attributes.address_dimensions_job(spark, base)
    streets = dims.filter("kind = 'street'")
    builds = dims.filter("kind = 'build'")
    assert streets.select("id").distinct().count() == streets.count()
    assert builds.select("id").distinct().count() == builds.count()
    joined = builds.join(streets.selectExpr("id as street_ref", "street as s"), "street_ref")
    assert joined.filter("s <> street").count() == 0
    assert joined.count() == builds.count()


def test_approx_monthly_payers_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F

    from billshift.plans.ledger import approx_monthly_payers_job

    pays = spark.read.parquet(f"{sf001}/pays.parquet").filter("type = 10 and cash > 0")
    exact = pays.groupBy(F.substring(F.from_unixtime("time", "yyyy-MM-dd"), 1, 7).alias("month")).agg(F.countDistinct("mid").alias("n"))
    got = approx_monthly_payers_job(spark, sf001).join(exact, "month", "full_outer").collect()
    assert got
    for r in got:
        assert r["payers"] is not None and r["n"] is not None
        assert abs(r["payers"] - r["n"]) <= 0.05 * r["n"]


