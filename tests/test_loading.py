"""Loading new accounts into the target, and the import file's export options."""

from __future__ import annotations

from billshift.plans import files
from billshift.plans.common import table
from billshift.plans.details import append_subscriber_details, place_ids
from billshift.plans.target_accounts import loaded_accounts_audit, new_subscribers, target_rows
from util import rows


def test_second_load_adds_nobody(spark, base):
    users, pays, target_users, target_bills = (table(spark, base, name) for name in ("users", "pays", "target_users", "target_bills"))
    loaded = new_subscribers(users, pays, target_users, target_bills)
    rows = loaded.collect()
    taken = {r.uid for r in target_users.collect()} | {r.bill_id for r in target_users.collect()} | {n for r in target_bills.collect() for n in (r.id, r.uid)}
    assert rows and len({r.uid for r in rows}) == len(rows) and not taken & {r.uid for r in rows} and min(r.uid for r in rows) > 0
    more_users, more_bills = target_rows(loaded)
    after = target_users.unionByName(more_users), target_bills.unionByName(more_bills)
    assert new_subscribers(users, pays, *after).count() == 0
    new = {r.source_id for r in rows}
    wrong = [r for r in loaded_accounts_audit(users, pays, *after).collect() if r.id in new]
    # Only an unknown balance differs: it is loaded as 0.
    assert all(r.item == "deposit" and r.source is None for r in wrong)


def test_export_options(spark, base):
    plain = dict(map(tuple, files.file_import_file_job(spark, base).collect()))
    off = files.import_file_with_options_job(spark, base, static_fields={}, skip_fields=(), login_to_uid=False, skip_errors=False, add_params="")
    assert dict(map(tuple, off.collect())) == plain
    for login, line in files.import_file_with_options_job(spark, base).collect():
        assert line.endswith("\tSKIP_ERRORS=1\t4.INTERNET_SKIP_FEE=1\t9.SKIP_FEE\t1.GID=1000\t5.STATUS=5\t")
        assert '\t5.DESCRIBE="Migration"\t' in line and "3.COMMENTS=" not in line and "\t4.TP_ID=" in line
        assert (f'\t1.UID="{login}"\t' in line) == (login.isascii() and login.isdigit())


def test_details_load_once(spark, base, tmp_path):
    target = str(tmp_path)
    append_subscriber_details(spark, base, target)
    tables = ("streets", "builds", "users_pi", "internet_main")
    first = {name: rows(spark.read.parquet(f"{target}/{name}")) for name in tables}
    append_subscriber_details(spark, base, target)
    assert {name: rows(spark.read.parquet(f"{target}/{name}")) for name in tables} == first
    people = spark.read.parquet(f"{target}/users_pi").filter("location_id > 0")
    builds = spark.read.parquet(f"{target}/builds")
    assert first["builds"] and builds.select("id").distinct().count() == builds.count() == people.select("location_id").distinct().count()
    assert builds.join(spark.read.parquet(f"{target}/streets").withColumnRenamed("id", "street_id"), "street_id").count() == builds.count()


def test_new_places_get_unused_ids(spark):
    people = spark.createDataFrame([("A", 5), ("A", 2), ("B", 1), ("C", 3)], "street string, number long")
    known = spark.createDataFrame([("B", 2), ("D", 7)], "street string, place_id long")
    assert dict(map(tuple, place_ids(people, ["street"]).collect())) == {"A": 2, "B": 1, "C": 3}
    assert dict(map(tuple, place_ids(people, ["street"], known).collect())) == {"A": 9, "B": 2, "C": 10}
