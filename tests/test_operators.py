"""Operators on small rows built here (values are made up), odd rows included."""

from __future__ import annotations

import datetime as dt
import decimal



from billshift.operators.accounts import invalid_logins, select_accounts
from billshift.operators.ledger import temporary_credit
from billshift.sources.vendors.fieldmap import login_to_uid, one_row_per_key, skip_fields, with_static_fields
from billshift.sources.vendors.joined import mikbill_payments


def users(spark):
    rows = [(1, "a", 1, 5), (2, "b b", 2, 6), (3, None, 3, 5), (4, "\x00x", 1, 7), (5, "12-34", 2, 5), (6, "", 99, 5), (7, "0", 1, 6)]
    return spark.createDataFrame(rows, "id long, name string, grp long, paket long")


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_select_accounts_first_selector_wins(spark):
    u = users(spark)
    assert ids(select_accounts(u, id_range=(2, 4), groups=[99])) == [2, 3, 4]
    assert ids(select_accounts(u, logins=["a", "b b", "zz"], groups=[99])) == [1, 2]
    wanted = spark.createDataFrame([("a",), ("a",), (None,)], "login string")
    assert ids(select_accounts(u, logins=wanted)) == [1]
    assert ids(select_accounts(u, exclude_groups=[1, 2], groups=[99])) == [3, 6]
    assert ids(select_accounts(u, groups=[99])) == [6]
    assert ids(select_accounts(u)) == [1, 2, 3, 4, 5, 6, 7]
    assert ids(select_accounts(u, groups=[1, 2], login_like="%b%", tariffs=[6])) == [2]


def test_invalid_logins_strict(spark):
    u = users(spark)
    loose = {r["id"]: r["reason"] for r in invalid_logins(u).collect()}
    strict = {r["id"]: r["reason"] for r in invalid_logins(u, strict=True).collect()}
    assert loose == {3: "falsy", 6: "falsy", 7: "falsy"}
    assert strict == {3: "falsy", 6: "falsy", 7: "falsy", 4: "nul", 5: "digits_dash"}


def test_temporary_credit_without_type_rule(spark):
    u = spark.createDataFrame([(1, decimal.Decimal("10")), (2, None)], "id long, balance decimal(20,6)")
    pays = spark.createDataFrame(
        [(1, 1, decimal.Decimal("3"), 20, 1000, 100), (1, 1, decimal.Decimal("3"), 20, 1000, 100), (2, 1, decimal.Decimal("4"), 10, 1000, 200), (3, 2, decimal.Decimal("1"), 20, 0, 50)],
        "id long, mid long, cash decimal(20,6), type int, category int, time long",
    )
    strict = {r["id"]: (r["credit"], r["sum"]) for r in temporary_credit(u, pays).collect()}
    loose = {r["id"]: (r["credit"], r["sum"], r["credit_date"]) for r in temporary_credit(u, pays, require_type=False).collect()}
    assert strict == {1: (decimal.Decimal("3.000000"), decimal.Decimal("7.000000")), 2: (decimal.Decimal("0.000000"), None)}
    assert loose[1][:2] == (decimal.Decimal("7.000000"), decimal.Decimal("3.000000"))
    assert loose[1][2] == dt.datetime(1970, 1, 1, 0, 3, 20) and loose[2][2] is None


def test_field_helpers(spark):
    df = spark.createDataFrame([("a", "p", None, "x"), ("b", "q", "7", "y"), ("a", "r", "1", "z")], "login string, password string, `1.UID` string, `3.FIO` string")
    got = {r["login"]: r["1.UID"] for r in login_to_uid(df).collect() if r["password"] != "r"}
    assert got == {"a": None, "b": "7"}  # only a login of digits can be a uid
    assert login_to_uid(spark.createDataFrame([("15", None)], "login string, `1.UID` string")).first()["1.UID"] == "15"
    assert with_static_fields(df, {"3.FIO": "same", "4.TP_ID": 5}).select("`3.FIO`", "`4.TP_ID`").distinct().collect()[0][:] == ("same", "5")
    assert skip_fields(df, ["3.FIO", "login"]).columns == ["login", "password", "1.UID"]
    last = {r["login"]: (r["password"], r["3.FIO"]) for r in one_row_per_key(df, "login", "password").collect()}
    assert last == {"a": ("r", "z"), "b": ("q", "y")}


def test_mikbill_payments_as_ledger_rows(spark):
    pays = spark.createDataFrame([(10, 1, 3, dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), decimal.Decimal("5")), (11, 9, 3, dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc), decimal.Decimal("6"))],
                                 "plategid long, uid long, bughtypeid int, date timestamp, summa decimal(20,6)")
    types = spark.createDataFrame([(3, "cash", 1)], "bughtypeid int, typename string, deposit_action int")
    subs = spark.createDataFrame([(1, "a")], "uid long, user string")
    got = [tuple(r) for r in mikbill_payments(pays, types, subs).collect()]
    assert got == [(10, 1, decimal.Decimal("5.000000"), 3, 1704153600)]


def test_attribute_compaction(spark, tmp_path):
    from billshift.streaming.attributes import compact_latest_attributes, read_latest_attributes

    table = str(tmp_path / "latest")
    rows = spark.createDataFrame([(1, 5, 4, "old"), (1, 5, 9, "new"), (2, 5, 3, "x")], "parent_id long, dopfield_id int, line_id long, field_value string")
    rows.write.parquet(f"{table}/batch_id=0")
    out = str(tmp_path / "snapshot")
    compact_latest_attributes(spark, table, out)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in read_latest_attributes(spark, table).collect()) == [(1, 5, 9, "new"), (2, 5, 3, "x")]
