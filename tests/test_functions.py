"""Column functions and sinks on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from billshift.functions import crypto, dates, encoding, masks, money, net, text
from billshift.operators.address import mailbox_name, split_city_street, split_full_address
from billshift.operators.ranking import ordinal, rank_within
from billshift.plans.files import mikrotik_secrets
from billshift.sinks.html import to_html_rows
from billshift.sinks.import_lines import to_import_lines
from billshift.sources.vendors.fieldmap import key_records
from billshift.sources.vendors.packed import primary_group


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_mac(spark):
    got = one(spark, net.normalize_mac, ["aabb.ccdd.eeff", "AABBCCDDEEFF", "bbccddeeff", "aa-bb-cc-dd-ee-ff", "", None, "0", "MAC: 829b08e22a51", "zz"])
    assert got == [
        "aa:bb:cc:dd:ee:ff",
        "AA:BB:CC:DD:EE:FF",
        "00:bb:cc:dd:ee:ff",
        "aa:bb:cc:dd:ee:ff",
        "00:00:00:00:00:00",
        "00:00:00:00:00:00",
        "00:00:00:00:00:00",
        "82:9b:08:e2:2a:51",
        "zz",
    ]


def test_int_to_ip_signed_and_unsigned(spark):
    got = one(spark, net.int_to_ip, [3232235777, -1062731519, 0, None, 4294967296, -2147483649], "v long")
    assert got == ["192.168.1.1", "192.168.1.1", "0.0.0.0", None, None, None]


def test_ip_to_int(spark):
    got = one(spark, net.ip_to_int, ["192.168.1.1", "256.1.1.1", " 1.2.3.4", "", None, "1.2.3"])
    assert got == [3232235777, None, None, None, None, None]


def test_netmask(spark):
    assert one(spark, net.prefix_to_netmask, ["24", "32", "0", "33"]) == ["255.255.255.0", "255.255.255.255", "0.0.0.0", None]


def test_binary_to_ip(spark):
    mapped = bytes.fromhex("00000000000000000000ffffc0a80101")
    assert one(spark, net.binary_to_ip, [bytearray(mapped)], "v binary") == ["192.168.1.1"]


def test_dates(spark):
    assert one(spark, dates.export_date, ["2020-03-04 10:11:12", "4.3.2020", "n/a", "0", "", None, "04-03-2020"]) == [
        "2020-03-04",
        "2020-03-04",
        "n/a",
        None,
        None,
        None,
        "04-03-2020",
    ]
    assert one(spark, dates.file_date, ["04-03-2020", "4.3.2020", "04.03-2020"]) == ["2020-03-04", "4.3.2020", "04.03-2020"]
    assert one(spark, dates.legacy_date, ["01.02.30", "01.02.31", "2020-01-02", "4.3.2020"]) == ["2030-02-01", "1931-02-01", "2020-01-02", "4.3.2020"]
    assert one(spark, dates.epoch_to_iso_date, [0, 86399, 86400, -1, None], "v long") == ["1970-01-01", "1970-01-01", "1970-01-02", "1969-12-31", None]
    assert one(spark, dates.stop_date, ["01.01.0001", "31.12.2024", " 01.02.2025 "]) == [None, "2024-12-31", "2025-02-01"]


def test_money(spark):
    got = one(spark, lambda c: money.normalize_money(c, exchange_rate=2), ["12,50", "abc", "-3.5", "1e5"])
    assert got == [decimal.Decimal("25.000000"), None, decimal.Decimal("-7.000000"), None]
    assert one(spark, money.scale_fixed_point, [123456789012345], "v long") == [decimal.Decimal("12345.68")]
    suffix = one(spark, lambda c: money.normalize_money(c, suffix="Грн."), ["12,5 Грн."])
    assert suffix == [decimal.Decimal("12.500000")]


def test_masks(spark):
    assert one(spark, masks.set_bit_positions, [13, 0, None, 1, 1 << 40], "v long") == ["4,3,1", None, None, "1", "41"]
    assert one(spark, lambda c: masks.packed_field(c, 2), ["a||b||c", "a||b"]) == ["c", None]


def test_encoding(spark):
    rows = [(bytearray(b"\xcf\xf0\xe8"),), (bytearray("При".encode()),), (bytearray(b"abc\r"),), (bytearray(b"\x98"),)]
    df = spark.createDataFrame(rows, "v binary")
    got = df.select(encoding.detect_encoding("v"), text.strip_trailing_cr(encoding.utf8_or_cp1251("v"))).collect()
    assert [tuple(r) for r in got] == [("windows-1251", "При"), ("utf-8", "При"), ("utf-8", "abc"), ("windows-1251", "�")]


def test_text_rules(spark):
    assert one(spark, text.truthy, ["0", "", None, "0.00", " "]) == [False, False, False, True, True]
    assert one(spark, text.blank_to_null, ["___", "нет", "-", "—", "...", " ", "\x00abc"]) == ["___", "нет", None, None, None, None, None]
    assert one(spark, text.cut_quotes, ['"abc"', "'x", 'y"', '"', "''"]) == ["abc", "x", "y", "", ""]
    assert one(spark, text.single_line, ["a\r\n\nb", "a\\nb", None]) == ["a b", "a\\nb", None]


def test_mailbox_name(spark):
    assert one(spark, mailbox_name, [" NAME@Example.com ", "a@b.org; c@d.org", "x at y"]) == ["NAME", "a", "x at y"]


def test_split_full_address(spark):
    df = spark.createDataFrame([("Main St 12/34",), ("nowhere",)], "a string")
    got = split_full_address(df, "a").select("street", "build", "flat").collect()
    assert [tuple(r) for r in got] == [("Main St", "12", "34"), ("nowhere", None, None)]
    got = split_full_address(df, "a", " ", "").select("street", "build", "flat").collect()
    assert tuple(got[0]) == ("Main St", "12/34", None)


def test_split_city_street(spark):
    df = spark.createDataFrame([("м. Town вул. Main",), ("вул. Main",), ("Town,вул.X",), ("с. Town вулиця X",)], "n string")
    got = split_city_street(df, "n").select("city", "street_name").collect()
    assert [tuple(r) for r in got] == [("м. Town", "Main"), (None, "вул. Main"), ("Town,", "X"), (None, "с. Town вулиця X")]


def test_rank_within_splits_hot_key(spark):
    # One key holds most rows, as a skewed login or shared IP would.
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(7)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "k string, o int")
    got = {(r["k"], r["o"]): r["rank"] for r in rank_within(df, ["k"], ["o"], group_limit=40).collect()}
    assert all(got[("hot", i)] == i + 1 for i in range(500))
    assert all(got[("cold", i)] == i + 1 for i in range(7))
    assert got[(None, 1)] == 1 and got[(None, 2)] == 2
    numbered = ordinal(spark.range(1000).withColumn("o", -F.col("id")), ["o"], col="n", group_limit=64).collect()
    assert sorted((r["o"], r["n"]) for r in numbered) == [(-999 + i, i + 1) for i in range(1000)]


def test_numbering_starts_no_job_before_its_result_is_read(spark):
    from billshift.operators.accounts import suffix_duplicate_logins
    from billshift.operators.address import split_full_address as split

    users = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id long, name string")
    spark.sparkContext.setJobGroup("numbering", "plans only")
    try:
        keys, places = suffix_duplicate_logins(users), ordinal(split(users, "name"), ["id"])
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("numbering")
        assert sorted(r["record_key"] for r in keys.collect()) == ["a", "a__2", "b"]
        assert sorted(r["ordinal"] for r in places.collect()) == [1, 2, 3]
        assert spark.sparkContext.statusTracker().getJobIdsForGroup("numbering")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_primary_group(spark):
    df = spark.createDataFrame([(1, 5), (1, 7), (2, 12), (3, None)], "uid long, group_id long")
    got = {r["uid"]: (r["_gids"], r["_primary"]) for r in primary_group(df).collect()}
    assert got == {1: ("5,7", 7), 2: ("12", None), 3: ("0", None)}


def test_import_line_golden(spark):
    df = spark.createDataFrame(
        [("a b", None, "Ann", "tv", "5", "0", "x\ty", "0.00", "abc")],
        "login string, password string, `3.FIO` string, `11.TP_NAME` string, `1.GID` string, `1.DISABLE` string, `3.COMMENTS` string, `5.SUM` string, `1.CREDIT` string",
    )
    line = to_import_lines(df).collect()[0]["line"]
    assert line == 'ab\t-\t1.GID="5"\t11.TP_NAME="tv"\t3.COMMENTS="x y"\t3.FIO="Ann"\t5.SUM="0.00"\t'


def test_import_line_rules(spark):
    df = spark.createDataFrame(
        [("u1", "p", "2", "12.03.2020", "Main St 12/34", "NULLx"), ("0", "p", "3", None, None, None), ("u2", "0", "9", "n/a", None, "NULL")],
        "login string, password string, `4.TP_ID` string, `3.CONTRACT_DATE` string, `3.ADDRESS_FULL` string, `3.PHONE` string",
    )
    tariff_map = spark.createDataFrame([("2", "102"), ("9", "0")], "old string, new string")
    lines = {r["record_key"]: r["line"] for r in to_import_lines(df, tariff_map=tariff_map, address_delimiters=(" ", "/"), skip_errors=True).collect()}
    assert set(lines) == {"u1", "u2"}
    assert lines["u1"] == (
        'u1\tp\t3.ADDRESS_STREET="Main St"\t3.ADDRESS_BUILD="12"\t3.ADDRESS_FLAT="34"\t3.CONTRACT_DATE="2020-03-12"\t'
        '3.PHONE="x"\t4.TP_ID="102"\tSKIP_ERRORS=1\t4.INTERNET_SKIP_FEE=1\t9.SKIP_FEE\t'
    )
    assert lines["u2"] == 'u2\t-\t3.CONTRACT_DATE="n/a"\t4.TP_ID="9"\tSKIP_ERRORS=1\t4.INTERNET_SKIP_FEE=1\t9.SKIP_FEE\t'


def test_html_rows(spark):
    df = spark.createDataFrame([("u<1", None, "0", None), ("u2", "pw", None, "2020-01-02 03:04")], "login string, password string, `1.GID` string, `3.EMPTY` string")
    pieces = sorted(to_html_rows(df).collect(), key=lambda r: (r["seq"], r["record_key"]))
    rows = {r["record_key"]: r["html"] for r in pieces if r["seq"] == 1}
    assert "<caption>2 accounts " in pieces[0]["html"] and pieces[0]["html"].endswith('<th scope="col">1.GID</th><th scope="col">3.EMPTY</th></tr>\n</thead>\n')
    assert '<th scope="colgroup" colspan="1">Account</th><th scope="colgroup" colspan="1">Personal data</th>' in pieces[0]["html"]
    assert rows["u<1"] == "<tr><td>u&lt;1</td><td>-</td><td>0</td><td></td></tr>\n"
    assert rows["u2"] == "<tr><td>u2</td><td>pw</td><td></td><td>2020-01-02 03:04</td></tr>\n"
    assert pieces[-1]["html"] == "</table>\n"


def test_mysql_aes_round_trip(spark):
    key = "made-up key for this test"
    df = spark.createDataFrame([("secret",), ("",), (None,)], "p string")
    enc = df.select(crypto.mysql_aes_encrypt("p", key).alias("e"))
    assert [r[0] for r in enc.select(crypto.mysql_aes_decrypt("e", key)).collect()] == ["secret", "", None]
    assert [r[0] for r in enc.select(crypto.mysql_aes_decrypt("e", "wrong")).collect()][0] != "secret"
    assert len(crypto.fold_mysql_key("x" * 40)) == 16


@pytest.mark.parametrize("n", [0, 3])
def test_limit_accounts(spark, n):
    from billshift.operators.accounts import limit_accounts

    df = spark.createDataFrame([(i,) for i in (5, 1, 9, 2)], "id long")
    assert [r["id"] for r in limit_accounts(df, n).collect()] == sorted([5, 1, 9, 2])[:n]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_rank_within_matches_window_on_sampled_ranges(spark, adaptive):
    from pyspark.sql import Window

    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        # 400k rows: a third on one key, the rest spread; the hot key is split into sub-buckets.
        df = spark.range(400_000).select(
            F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 5000).cast("string")).alias("k"),
            (F.col("id") * 7919 % 400_003).alias("o"),
        )
        ours = rank_within(df, ["k"], ["o"], group_limit=5000)
        plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy("o")).cast("int"))
        assert ours.exceptAll(plain).count() == 0
        assert ours.count() == df.count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_cidr_phone_and_nas_port_parts(spark):
    df = spark.createDataFrame([("10.0.0.5/24", "111,222_333", "10.1.1.1#7"), ("ip 10.0.0.5 x", "abc_", ""), (None, None, "x")], "ip string, ph string, nas string")
    phone, cel = text.phone_parts("ph")
    nas_ip, port = net.nas_port_parts("nas")
    got = [tuple(r) for r in df.select(net.cidr_ip("ip"), net.cidr_netmask("ip"), phone, cel, nas_ip, port).collect()]
    assert got == [
        ("10.0.0.5", "255.255.255.0", "111222", "333", "10.1.1.1", "7"),
        ("10.0.0.5", None, "abc_", None, None, None),
        (None, None, None, None, None, None),
    ]


def test_active_subscription_and_enrich(spark):
    from billshift.operators.tariffs import active_subscription
    from billshift.sources.vendors.fieldmap import enrich

    users = spark.createDataFrame([(1, 5), (2, 0), (3, 0)], "id long, paket3 long")
    plans = spark.createDataFrame([(5, "TV Basic")], "id long, name string")
    subs = spark.createDataFrame([(2, "megogo", 2_000_000_000), (3, "old", 1_000)], "mid long, name string, date_k long")
    got = {r["id"]: r["tp_name"] for r in active_subscription(users, plans, subs, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)).collect()}
    assert got == {1: "TV Basic", 2: "megogo", 3: None}
    streets = spark.createDataFrame([(5, "Main", 0), (6, "Gone", 1)], "sid long, sname string, deleted int")
    accounts = spark.createDataFrame([(1, 5), (2, 6)], "uid long, street long")
    out = {r["uid"]: r["sname"] for r in enrich(accounts, [(streets, "street", "sid", F.col("deleted") == 0)]).collect()}
    assert out == {1: "Main", 2: None}


def test_migrate_payments_rerun_adds_nothing(spark, sf001):
    from billshift.plans.payments import migrate_payments

    pays = spark.read.parquet(f"{sf001}/pays.parquet")
    users = spark.read.parquet(f"{sf001}/users.parquet")
    targets = spark.read.parquet(f"{sf001}/target_users.parquet")
    first = migrate_payments(pays, users, targets)
    assert migrate_payments(pays, users, targets, existing=first).count() == 0


def test_cp1251_round_trip(spark):
    values = ["Привіт, Їжак Ґанок", "plain", "emoji \U0001f600", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(encoding.text_to_cp1251("v").alias("b")).select(encoding.cp1251_to_text("b"), "b").collect()
    assert [r[0] for r in got] == ["Привіт, Їжак Ґанок", "plain", "emoji ?", None]
    assert bytes(got[0][1]) == "Привіт, Їжак Ґанок".encode("cp1251")


def test_clean_identifiers(spark):
    from billshift.operators.accounts import clean_identifiers

    df = spark.createDataFrame([(" Ab C ", "12-3-4", "10.0.0.1;", "x" * 30)], "login string, c string, ip string, name string")
    got = clean_identifiers(df, logins=["login"], contracts=["c"], ips=["ip"], lower_logins=True, max_lengths={"name": 20}).first()
    assert (got["login"], got["c"], got["ip"], got["name"]) == ("abc", "1234", "10.0.0.1", "x" * 20)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_utc_formatting_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1700000000,), (86399,), (None,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        got = [tuple(r) for r in df.select(dates.utc_date("t"), dates.utc_datetime("t"), dates.utc_date("t", -30), dates.first_of_next_month("t")).collect()]
        assert got == [
            ("2023-11-14", "2023-11-14 22:13:20", "2023-10-15", "2023-12-01"),
            ("1970-01-01", "1970-01-01 23:59:59", "1969-12-02", "1970-02-01"),
            (None, None, None, None),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_written_files_keep_order(spark, tmp_path):
    import glob

    from billshift.sinks.html import write_html
    from billshift.sinks.import_lines import write_import_file

    # Made-up logins, including ones whose byte order differs from numeric order.
    logins = ["10", "9", "b", "A", "ж", "a"]
    df = spark.createDataFrame([(lg, "p", "x") for lg in logins], "login string, password string, `3.FIO` string").repartition(3)
    out = str(tmp_path / "import")
    write_import_file(to_import_lines(df), out)
    lines = [line for f in sorted(glob.glob(f"{out}/part-*")) for line in open(f, encoding="utf-8").read().splitlines()]
    assert [line.split("\t")[0] for line in lines] == sorted(logins, key=lambda s: s.encode())
    page = str(tmp_path / "page")
    write_html(to_html_rows(df), page)
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{page}/part-*")))
    assert text.startswith("<table>") and text.endswith("</table>\n")
    assert text.index("<td>10</td>") < text.index("<td>9</td>") < text.index("<td>A</td>")


def test_final_line_breaks_and_oversized_cells(spark):
    # Made-up cells: a final line break is part of the value, and no cell ends a job.
    row = spark.createDataFrame([("a\r\r", "bbccddeeff\n", "1.2.3.4\r", "10.0.0.1/99999999999", "1 234,50 Грн.")], "cr string, mac string, ip string, cidr string, money string")
    got = row.select(text.strip_trailing_cr("cr"), net.normalize_mac("mac"), net.ip_to_int("ip"), net.cidr_netmask("cidr"), money.normalize_money("money", suffix="Грн\\.")).first()
    assert (got[0], got[1], got[2], got[3], str(got[4])) == ("a\r", "bbccddeeff\n", None, None, "1234.500000")


def test_record_keys_come_from_cleaned_logins(spark):
    df = spark.createDataFrame([("ab c", 10), ("abc", 9), (" ", 1), (" abc", 11)], "login string, id long")
    assert {(r.id, r.login, r.record_key) for r in key_records(df, "id").collect()} == {(9, "abc", "abc"), (10, "abc", "abc__2"), (11, "abc", "abc__3")}


def test_router_passwords_have_no_padding(spark):
    lines = ["  1   ;;; Made-up entry", "    user1   pppoe   pass word     home   10.0.0.1  "]
    landing = spark.createDataFrame([("r", i + 1, "ppp_secrets", line.encode()) for i, line in enumerate(lines)], "file_name string, line_no long, kind string, line binary")
    assert [r.password for r in mikrotik_secrets(landing).collect()] == ["pass word"]
