"""Source extracts on small vendor-shaped rows built here (names and values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from billshift.operators.loads import account_disable, internet_services, migrate_ip_pools, migrate_periodic_tariffs
from billshift.sinks.import_lines import to_import_lines
from billshift.sources.vendors import carbon, joined, packed, single_table

UTC = dt.timezone.utc


def by_key(df):
    return {r["record_key"]: r.asDict() for r in df.collect()}


def test_klientai_falls_back_to_client_code(spark):
    rows = [(1, "", "pw", "Jonas", "Jonaitis"), (2, "ona", "pw", None, "Onaite"), (3, "ona", "pw", "Ona", None)]
    df = spark.createDataFrame(rows, "kodas long, s_login string, s_password string, vardas string, pavarde string")
    for c in ("timestamp", "asmeninis_kreditas", "sutartis", "miestas", "gatve", "namas", "butas", "email", "filialas", "pvm_kodas", "planas", "planas_id", "kreipinys"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = by_key(single_table.extract_klientai({"klientai": df}))
    assert set(got) == {"1", "ona", "ona__2"}
    assert got["1"]["3.FIO"] == "Jonas Jonaitis"
    assert got["ona"]["3.FIO"] == "Onaite" and got["ona__2"]["3.FIO"] == "Ona"


def test_easyhotspot_plan_lookup(spark):
    vouchers = spark.createDataFrame([("v1", "p", "Day"), ("v2", "p", "Unknown")], "username string, password string, billingplan string")
    plans = spark.createDataFrame([(7, "Day"), (9, "Week")], "id long, name string")
    got = by_key(single_table.extract_easyhotspot({"voucher": vouchers, "billingplan": plans}))
    assert got["v1"]["4.TP_ID"] == "7" and got["v2"]["4.TP_ID"] is None


def test_mikbill_states_and_ip_choice(spark):
    cols = "uid long, user string, password string, gid long, houseid long, real_ip int, framed_ip string, local_ip string, deposit string"
    base = [(1, "a", "p", 1, None, 1, "1.1.1.1", "10.0.0.1", "5")]
    empty = spark.createDataFrame([], cols)
    tables = {
        "users": spark.createDataFrame(base, cols),
        "usersblok": spark.createDataFrame([(2, "b", "p", 1, None, 0, "2.2.2.2", "10.0.0.2", "0")], cols),
        "usersdel": spark.createDataFrame([(3, "c", "p", 1, None, 0, None, "10.0.0.3", "0")], cols),
        "usersfreeze": spark.createDataFrame([(4, "d", "p", 1, None, 0, None, "10.0.0.4", "0")], cols),
        "packets": spark.createDataFrame([(1, "Home", "100", "0")], "gid long, packet string, fixed_cost string, do_fixed_credit_summa string"),
        "inetspeedlist": spark.createDataFrame([("a", 2048)], "username string, user_speed_in long"),
        "lanes_houses": spark.createDataFrame([], "houseid long, neighborhoodid long, house string"),
        "lanes_neighborhoods": spark.createDataFrame([], "neighborhoodid long, neighborhoodname string"),
        "usersadress": spark.createDataFrame([], "user string, lane string, house string, porches string, floors string"),
    }
    for name in ("users", "usersblok", "usersdel", "usersfreeze"):
        for c in ("expired", "credit", "add_date", "fixed_cost", "app", "address", "prim", "numdogovor", "email", "fio", "passportserie", "phone", "sms_tel", "mob_tel", "framed_mask", "local_mac"):
            tables[name] = tables[name].withColumn(c, F.lit(None).cast("string"))
    got = by_key(joined.extract_mikbill(tables, states=("active", "blocked", "deleted", "frozen")))
    assert got["a"]["4.IP"] == "1.1.1.1" and got["b"]["4.IP"] == "10.0.0.2"
    assert (got["a"]["1.DISABLE"], got["b"]["1.DISABLE"], got["d"]["1.DISABLE"]) == ("0", "4", "3")
    assert got["c"]["1.DELETED"] == "1" and got["a"]["1.DELETED"] == "0"
    assert got["a"]["4.SPEED"] == "2.0" and got["a"]["4.TP_NAME"] == "Home"
    assert empty.count() == 0


def test_mikrobill_unpacks_packed_columns(spark):
    other = "||".join(["", "", "Main St 5/7", "0501112233", "x@y.z", "", "aabb.ccdd.eeff", "", "", "c1"] + [""] * 24 + ["150"])
    pinfo = "||".join([""] * 20 + ["01.02.2015", "AB", "12", "3456", "", "", "c3", "", "77"])
    df = spark.createDataFrame(
        [("u1", "pw", " 31.12.2024 ", "g", "k-1", "Fio", "10.0.0.1;", "2,5-0 Mbit", "Home", "1 234,50 Грн.", other, pinfo)],
        "user_name string, user_pswd string, stopdate string, group_guid string, contract string, FIO string, usrip string, spdlim string, tarif string, ballance string, otherinfo string, pinfo string",
    )
    got = by_key(packed.extract_mikrobill({"stat": df}))["u1"]
    assert got["3.ADDRESS_FULL"] == "Main St 5/7" and got["4.CID"] == "aabb.ccdd.eeff" and got["1.CREDIT"] == "150"
    assert got["1.EXPIRE"] == "2024-12-31" and got["4.IP"] == "10.0.0.1" and got["4.SPEED"] == "2.50"
    assert got["3.PASPORT_NUM"] == "AB 12 3456" and got["1.COMPANY_ID"] == "77" and got["3.COMMENTS"] == "c1\n\nc3"
    assert str(got["5.SUM"]) == "1234.500000"
    line = to_import_lines(packed.extract_mikrobill({"stat": df}), key="record_key", address_delimiters=(" ", "/")).collect()[0]["line"]
    assert '3.ADDRESS_STREET="Main St"\t3.ADDRESS_BUILD="5"\t3.ADDRESS_FLAT="7"' in line


def test_carbon4_drops_invalid_logins_and_repairs_text(spark):
    users = spark.createDataFrame(
        [(1, "ok", bytearray("пароль".encode("cp1251")), bytearray("Іван".encode("cp1251")), 0), (2, "12-34", bytearray(b"x"), bytearray(b"y"), 1), (3, "nul", bytearray(b"\x00\x00"), bytearray(b"-"), 1)],
        "ID long, LOGIN string, PSW binary, IDENTIFY binary, ENABLED int",
    )
    for c in ("HOME_ID", "IP"):
        users = users.withColumn(c, F.lit(None).cast("long"))
    for c in ("OSTATOK", "ACTIVATE_DATE", "PARID", "A_HOME_NUMBER", "EMAIL", "MAC", "LIMIT", "TARIFF_NO"):
        users = users.withColumn(c, F.lit(None).cast("string"))
    attrs = spark.createDataFrame([(1, 1, bytearray("тел".encode("cp1251")))], "USER_ID long, ATTRIBUTE_ID int, ATTRIBUTE_VALUE binary")
    homes = spark.createDataFrame([], "ID long, COUNTRY string, REGION string, CITY string, STREET string, S_NUMBER string")
    got = by_key(carbon.extract_carbon4({"USERS": users, "ATTRIBUTE_VALUES": attrs, "HOMES": homes}))
    assert set(got) == {"ok", "nul"}
    assert got["ok"]["password"] == "пароль" and got["ok"]["3.FIO"] == "Іван" and got["ok"]["1.DISABLE"] == "1" and got["ok"]["3.PHONE"] == "тел"
    assert got["nul"]["password"] == "xxxx" and got["nul"]["3.FIO"] is None


def test_standalone_service_skips_bundled_ones(spark):
    links = spark.createDataFrame([(1, 10, 1, 0), (1, 11, 1, 0), (2, 11, 0, 0), (3, 12, 1, 0)], "ABONENT_ID long, USLUGA_ID long, ENABLED int, DELETED int")
    services = spark.createDataFrame([(10, "TV", 1230000000000), (11, "Static IP", 500000000000), (12, "Old", 10)], "ID long, NAME string, SUMMA long")
    bundles = spark.createDataFrame([(10, 5), (12, 99)], "USLUGA_ID long, TARIF_ID long")
    tariffs = spark.createDataFrame([(5,)], "ID long")
    got = {r["_svc_ab"]: (r["_svc_id"], r["_svc_name"], str(r["_svc_sum"])) for r in carbon.standalone_service(links, services, bundles, tariffs).collect()}
    assert got == {1: (11, "Static IP", "50.00"), 3: (12, "Old", "0.00")}


def test_lanbilling_company_and_person(spark):
    accounts = spark.createDataFrame(
        [(1, 1, "CoLogin", "cpw", "Company Ltd", "co descr"), (2, 2, "PERSON_WITH_A_VERY_LONG_LOGIN", None, "Person", "pers\ndescr")],
        "uid long, type int, login string, pass string, name string, descr string",
    )
    for c in ("email", "phone", "mobile", "birthdate", "inn", "pass_sernum", "pass_no", "pass_issuedate", "pass_issueplace", "pass_issuedep"):
        accounts = accounts.withColumn(c, F.lit(None).cast("string"))
    vg = spark.createDataFrame([(11, 1, "svc1", "spw", "svc descr", 1, 0), (12, 1, "svc2", "spw2", "d", 1, 0), (21, 2, "p", "pp", "d", 1, 0), (22, 2, "old", "x", "d", 1, 1)], "vg_id long, uid long, login string, pass string, descr string, tar_id long, archive int")
    addr_cols = "uid long, address string, city long, street long, building long, flat long"
    tables = {
        "accounts": accounts,
        "vgroups": vg,
        "tarifs": spark.createDataFrame([(1, "Tariff one")], "tar_id long, descr string"),
        "agreements": spark.createDataFrame([(2, "A-2", "c", dt.date(2020, 1, 2), "0", "15")], "uid long, number string, code string, date date, credit string, balance string"),
        "usergroups_staff": spark.createDataFrame([(2, 5), (2, 7), (1, 12)], "uid long, group_id long"),
        "usergroups": spark.createDataFrame([(7, "seven")], "group_id long, name string"),
        "accounts_addr": spark.createDataFrame([(2, "full", 1, 1, 1, 1)], addr_cols),
        "vgroups_addr": spark.createDataFrame([(11, "vfull", 1, 1, 1, 1)], addr_cols.replace("uid", "vg_id")),
        "address_city": spark.createDataFrame([(1, "City")], "record_id long, name string"),
        "address_street": spark.createDataFrame([(1, "Street")], "record_id long, name string"),
        "address_building": spark.createDataFrame([(1, "5", "01001")], "record_id long, name string, idx string"),
        "address_flat": spark.createDataFrame([(1, "9")], "record_id long, name string"),
        "staff": spark.createDataFrame([(21, bytearray(bytes.fromhex("00000000000000000000ffffc0a80101")), bytearray(bytes.fromhex("00000000000000000000ffffffffff00")), 0)], "vg_id long, segment binary, mask binary, archive int"),
        "ports": spark.createDataFrame([(21, 3, 4, "ge-1", "port c")], "vg_id long, device_id long, vlan_id long, name string, comment string"),
        "vlans": spark.createDataFrame([(4, 100, 200)], "record_id long, outer_vlan int, inner_vlan int"),
        "devices_options": spark.createDataFrame([(3, "IP", "10.1.1.1"), (3, "Community", "public")], "device_id long, name string, value string"),
    }
    got = by_key(packed.extract_lanbilling(tables))
    assert set(got) == {"svc1", "svc2", "person_with_a_very_long_login"}
    person = got["person_with_a_very_long_login"]
    assert person["password"] == "lanbill_password" and person["1.UID"] == "2" and person["3.COMMENTS"] == "persdescr"
    assert person["1.GID"] == "7" and person["1.GID_NAME"] == "seven" and person["3._GIDS"] == "5,7"
    assert person["4.IP"] == "192.168.1.1" and person["4.NETMASK"] == "255.255.255.0" and person["4.NAS_IP"] == "10.1.1.1"
    assert person["4.VLAN"] == "200" and person["1.ACTIVATE"] == "2020-01-02" and person["3.ADDRESS_STREET"] == "Street"
    company = got["svc1"]
    assert company["password"] == "spw" and company["1.UID"] == "" and company["1.COMPANY_NAME"] == "Company Ltd"
    assert company["3.ADDRESS_FULL"] == "vfull" and company["4.VLAN"] == "1" and company["1.ACTIVATE"] == "0000-00-00"
    assert company["1.GID"] is None and company["3._GIDS"] == "12"


def test_loads(spark):
    df = spark.createDataFrame([("killed", 3), ("killed", 1), ("", 1), (None, 1)], "k string, s int")
    assert [r[0] for r in df.select(account_disable(F.col("k"), F.col("s"))).collect()] == [0, 1, 0, 0]
    comp = spark.createDataFrame([(5, "10.0.0.1", "m", 3)], "user long, ip string, mac string, port int")
    modem = spark.createDataFrame([("172.17.1.1", "mm", "Zyxel", "-adsl"), ("10.9.9.9", "x", "n", "t")], "ip string, mac string, name_m string, type string")
    got = sorted(tuple(r) for r in internet_services(comp, modem).select("uid", "ip", "tp_id", "comments").collect())
    assert got == [(2, 2886795521, 1, "Zyxel-adsl"), (5, 167772161, None, None)]
    tariffs = spark.createDataFrame([(154, "d", "day", "1.5", "45"), (155, "m", "month", "1", "30"), (1, "x", "day", "1", "1")], "id long, name string, dayORmonth string, cost_day string, cost string")
    periodic = {r["id"]: (r["period"], str(r["price"])) for r in migrate_periodic_tariffs(tariffs).collect()}
    assert periodic == {154: (0, "1.500000"), 155: (1, "30.000000"), 1: (0, "1.000000")}
    sectors = spark.createDataFrame([(7, "s7", "255.255.255.0", "10.1.2.0", "8.8.8.8", "10.1.2.1", 12, "eth0")], "sectorid long, sector string, mask string, subnet string, dns_serv string, routers string, vlanid int, iface string")
    pool = migrate_ip_pools(sectors).collect()[0]
    assert (pool["netmask"], pool["ip"], pool["gateway"], pool["comments"], pool["counts"]) == (4294967040, 167838208, 167838209, "eth0/7", 253)


def test_easyhotspot_loose_plan_names(spark):
    vouchers = spark.createDataFrame([("v1", "p", "day "), ("v2", "p", "DAY")], "username string, password string, billingplan string")
    plans = spark.createDataFrame([(7, "Day"), (9, "Week")], "id long, name string")
    exact = by_key(single_table.extract_easyhotspot({"voucher": vouchers, "billingplan": plans}))
    loose = by_key(single_table.extract_easyhotspot({"voucher": vouchers, "billingplan": plans}, loose_names=True))
    assert exact["v1"]["4.TP_ID"] is None and loose["v1"]["4.TP_ID"] == "7" and loose["v2"]["4.TP_ID"] == "7"


def test_utm5_period_zero_dates(spark):
    from billshift.sources.vendors.joined import _period_date

    df = spark.createDataFrame([(0,), (None,), (86400,)], "d long")
    mysql = [r[0] for r in df.select(_period_date("d")()).collect()]
    pg = [r[0] for r in df.select(_period_date("d", zero_is_missing=False)()).collect()]
    assert mysql == ["0000-00-00", "0000-00-00", "1970-01-02"]
    assert pg == ["1970-01-01", "0000-00-00", "1970-01-02"]
