"""Every mapped field of the source extracts, on small made-up tables with rows that must not be picked."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from billshift.operators import loads
from billshift.sources.vendors import carbon, joined, nodeny, single_table

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(year: int, month: int, day: int) -> dt.datetime:
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)


def table(spark, columns: str, *rows: tuple):
    """Columns are text unless a type follows their name after a colon."""
    return spark.createDataFrame(list(rows), ", ".join(c.replace(":", " ") if ":" in c else f"{c} string" for c in columns.split()))


def named(spark, columns: str):
    """One row in which every column holds its own name."""
    return table(spark, columns, tuple(columns.split()))


def accounts(df) -> dict[str, dict]:
    """Fields with a value, by record key."""
    return {r.record_key: {k: v for k, v in r.asDict().items() if v is not None and k not in ("record_key", "login")} for r in df.collect()}


SINGLE = {
    "freenibs": (
        lambda t: single_table.extract_freenibs({"users": t.withColumn("uid", F.lit(1))}),
        "user password expired credit add_date blocked address fio phone framed_ip simultaneous_use gid allow_callback deposit",
        "user",
        {"password": "password", "1.EXPIRE": "expired", "1.CREDIT": "credit", "1.REGISTRATION": "add_date", "1.DISABLE": "blocked", "3.ADDRESS_STREET": "address",
         "3.FIO": "fio", "3.PHONE": "phone", "4.IP": "framed_ip", "4.SIMULTANEONSLY": "simultaneous_use", "4.TP_ID": "gid", "4.CALLBACK": "allow_callback", "5.SUM": "deposit"},
    ),
    "stargazer": (
        lambda t: single_table.extract_stargazer({"tb_users": t}),
        "login Password Credit StgGroup Address Note Email RealName Phone IP Tariff Cash",
        "login",
        {"password": "Password", "1.CREDIT": "Credit", "1.GID": "StgGroup", "3.ADDRESS_STREET": "Address", "3.COMMENTS": "Note", "3.EMAIL": "Email",
         "3.FIO": "RealName", "3.PHONE": "Phone", "4.IP": "IP", "4.TP_ID": "Tariff", "5.SUM": "Cash"},
    ),
    "bbilling": (
        lambda t: single_table.extract_bbilling({"data": t}),
        "CardNumber PIN SerialNumber TariffPlanName SubscriberName TariffPlanNameID Saldo",
        "CardNumber",
        {"password": "PIN", "3._serialnumber": "SerialNumber", "3._tariffplanname": "TariffPlanName", "3._subscribername": "SubscriberName",
         "4.TP_ID": "TariffPlanNameID", "5.SUM": "Saldo"},
    ),
    "odbc": (
        lambda t: single_table.extract_odbc({"users": t}),
        "user__login user__pass user__createdt group__id user__deletedt user_state__id user__framed_ip_address tariff__id",
        "user__login",
        {"password": "user__pass", "1.CREDIT_DATE": "user__createdt", "1.GID": "group__id", "1.DELETED": "user__deletedt", "4.DISABLE": "user_state__id",
         "4.IP": "user__framed_ip_address", "4.TP_ID": "tariff__id"},
    ),
    "utm4": (
        lambda t: single_table.extract_utm4({"users": t.withColumn("id", F.lit(1)).withColumn("reg_date", F.lit(86400))}),
        "login password credit block actual_address email full_name ip tariff bill",
        "login",
        {"password": "password", "1.CREDIT": "credit", "1.REGISTRATION": "1970-01-02", "1.DISABLE": "block", "3.ADDRESS_STREET": "actual_address", "3.EMAIL": "email",
         "3.FIO": "full_name", "4.IP": "ip", "4.TP_ID": "tariff", "5.SUM": "bill"},
    ),
    "unisys": (
        lambda t: single_table.extract_unisys({"users": t.withColumn("id", F.lit(1)).withColumn("allowsince", F.lit(at(2020, 5, 6)))}),
        "name since address rem email fullname phone balance",
        "name",
        {"password": "-", "1.ACTIVATE": "2020-05-06", "1.REGISTRATION": "since", "3.ADDRESS_STREET": "address", "3.COMMENTS": "rem", "3.EMAIL": "email",
         "3.FIO": "fullname", "3.PHONE": "phone", "5.SUM": "balance"},
    ),
}


@pytest.mark.parametrize("source", sorted(SINGLE))
def test_single_table_sources(spark, source):
    extract, columns, login, fields = SINGLE[source]
    assert accounts(extract(named(spark, columns))) == {login: fields}


def test_mabill_takes_the_mail_password_for_one_crypt_method(spark):
    columns = "uid:int user password email email_pass crypt_method:int speed"
    users = table(spark, columns, (1, "a", "own", "box@example.org", "mail", 1, "5"), (2, "b", "own", "b@example.org", "mail", 0, "6"))
    for c in "expired credit add_date blocked address fio phone framed_ip simultaneous_use gid allow_callback deposit".split():
        users = users.withColumn(c, F.lit(None).cast("string"))
    got = accounts(single_table.extract_freenibs({"users": users}, mabill=True, email_domain=3))
    assert got == {
        "a": {"password": "mail", "4.SPEED": "5", "6.USERNAME": "box", "6.DOMAINS_SEL": "3", "6.PASSWORD": "mail"},
        "b": {"password": "own", "4.SPEED": "6", "6.USERNAME": "b", "6.DOMAINS_SEL": "3", "6.PASSWORD": "mail"},
    }


def test_stargazer_pg(spark):
    users = named(spark, "name passwd credit address note real_name phone fk_tariff cash").withColumn("pk_user", F.lit(4))
    ips = table(spark, "fk_user:int ip", (4, "10.0.0.9"), (4, "10.0.0.2"), (5, "10.0.0.1"))
    assert accounts(single_table.extract_stargazer_pg({"tb_users": users, "tb_allowed_ip": ips})) == {
        "name": {"password": "passwd", "1.CREDIT": "credit", "3.ADDRESS_STREET": "address", "3.COMMENTS": "note", "3.FIO": "real_name", "3.PHONE": "phone",
                 "4.TP_ID": "fk_tariff", "4.IP": "10.0.0.2", "5.SUM": "cash"}
    }


def utm5_tables(spark) -> dict:
    text = "login password flat_number email full_name passport home_telephone work_telephone mobile_telephone icq_number web_page actual_address"
    users = named(spark, text).select("*", F.lit(1).alias("id"), F.lit(86400).alias("create_date"), F.lit(5).alias("house_id"), F.lit(0).alias("is_blocked"))
    gone = users.withColumn("id", F.lit(2)).withColumn("login", F.lit("gone")).withColumn("is_blocked", F.lit(1))
    return {
        "users": users.union(gone),
        "users_accounts": table(spark, "uid:int account_id:int comments", (1, 10, "note"), (2, 20, "old")),
        "accounts": table(spark, "id:int balance credit is_blocked:int is_deleted:int", (10, "7.5", "3", 256, 0), (20, "1", "0", 0, 1)),
        "users_groups_link": table(spark, "user_id:int group_id:int", (1, 8)),
        "groups": table(spark, "id:int group_name", (8, "Town")),
        "account_tariff_link": table(spark, "account_id:int tariff_id:int discount_period_id:int is_deleted:int", (10, 3, 1, 1), (10, 4, 2, 0)),
        "discount_periods": table(spark, "id:int start_date:int end_date:int", (1, 0, 0), (2, 172800, 259200)),
        "tariffs": table(spark, "id:int name is_deleted:int", (3, "Old", 0), (4, "Fast", 0)),
        "service_links": table(spark, "id:int user_id:int is_deleted:int", (30, 1, 1), (31, 1, 0)),
        "iptraffic_service_links": table(spark, "id:int ip_group_id:int is_deleted:int", (30, 40, 0), (31, 41, 0)),
        "ip_groups": table(spark, "ip_group_id:int ip:long mac is_deleted:int", (40, 1, "no", 0), (41, -1062731519, "mac", 0)),
        "houses": table(spark, "id:int street number post_code city building", (5, "street", "number", "zip", "city", "building")),
    }


UTM5_SHARED = {
    "password": "password", "1.ACTIVATE": "1970-01-03", "1.EXPIRE": "1970-01-04", "1.CREDIT": "3", "1.GID": "8", "1.REGISTRATION": "1970-01-02", "3.ADDRESS_FLAT": "flat_number",
    "3.COMMENTS": "note", "3.EMAIL": "email", "3.FIO": "full_name", "3.PASPORT_GRANT": "passport", "3.PHONE": "home_telephone", "3.COUNTRY_ID": "804",
    "3._work_telephone": "work_telephone", "3._mobile": "mobile_telephone", "3._tariff_name": "Fast", "3._group_name": "Town", "4.TP_ID": "4", "5.SUM": "7.5",
}


def test_utm5(spark):
    tables = utm5_tables(spark)
    expected = UTM5_SHARED | {
        "1.DISABLE": "1", "3.ADDRESS_STREET": "street", "3.ADDRESS_BUILD": "number", "3.ZIP": "zip", "3.CITY": "city", "3._entrance": "building",
        "3._icq_number": "icq_number", "3._web_page": "web_page", "3._old_id": "1", "4.CID": "mac", "4.IP": "192.168.1.1",
    }
    assert accounts(joined.extract_utm5(tables)) == {"login": expected}
    tables["tariffs"] = tables["tariffs"].withColumn("is_deleted", F.lit(1))
    without_name = {k: v for k, v in expected.items() if k != "3._tariff_name"}
    assert accounts(joined.extract_utm5(tables)) == {"login": without_name}


def test_utm5_on_postgresql_keeps_deleted_accounts(spark):
    got = accounts(joined.extract_utm5(utm5_tables(spark), postgres=True))
    assert got["login"] == UTM5_SHARED | {"1.DISABLE": "0", "3.ADDRESS_STREET": "actual_address", "3.ADDRESS_BUILD": "5"}
    assert got["gone"]["1.DISABLE"] == "1" and got["gone"]["1.GID"] == "0" and got["gone"]["4.TP_ID"] == "0" and got["gone"]["1.ACTIVATE"] == "0000-00-00"


def test_traffpro(spark):
    tables = {
        "clients": table(spark, "id:int login date id_groups", (1, "a", "2020-01-02", "6")),
        "clients_traff_check_money": table(spark, "id:int traff_tarif:int traff_money_add", (1, 3, "12.5"), (2, 4, "9")),
        "bus_tarif_plane": table(spark, "id:int discount speed", (3, "10", "100"), (4, "0", "1")),
        "clients_addr": table(spark, "id:int addr_eth addr_ip", (1, "mac", "10.0.0.1")),
        "clients_vpn": table(spark, "id:int key", (1, "pw")),
        "contacts": table(
            spark, "id:int addr_registration:int num_contract email surname phone_mob passport_date passport_create passport_namber",
            (1, 7, "c1", "e", "Name", "050", "2001-02-03", "office", "AB1"),
        ),
        "contacts_addr": table(spark, "id:int street:int house apartment comment", (7, 8, "12", "34", "note"), (1, 9, "x", "x", "x")),
        "street": table(spark, "id:int name city_id:int", (8, "Main", 9), (9, "Other", 1)),
        "city": table(spark, "city:int name", (9, "Town"), (1, "Else")),
    }
    assert accounts(joined.extract_traffpro(tables)) == {
        "a": {"password": "pw", "1.ACTIVATE": "2020-01-02", "1.GID": "6", "1.REDUCTION": "10", "3.ADDRESS_STREET": "Main", "3.ADDRESS_BUILD": "12", "3.ADDRESS_FLAT": "34",
              "3.CITY": "Town", "3.COMMENTS": "note", "3.CONTRACT_ID": "c1", "3.EMAIL": "e", "3.FIO": "Name", "3.PHONE": "050", "3.PASPORT_NUM": "AB1",
              "3.PASPORT_DATE": "2001-02-03", "3.PASPORT_GRANT": "office", "4.CID": "mac", "4.IP": "10.0.0.1", "4.SPEED": "100", "4.TP_ID": "3", "5.SUM": "12.5"}
    }


def test_lms(spark):
    text = "pin address message email lastname phone1 zip city"
    customers = named(spark, text).select("*", F.lit(5).alias("id"), F.lit(86400).alias("creationdate"), F.lit(0).alias("deleted"))
    tables = {
        "customers": customers,
        "assignments": table(spark, "id:int customerid:int tariffid:int", (2, 5, 9), (1, 5, 8), (0, 6, 7)),
        "customerassignments": table(spark, "id:int customerid:int customergroupid:int", (1, 5, 3)),
        "cash": table(spark, "id:int customerid:int value:decimal(20,2)", (1, 5, None), (2, 6, None)).withColumn("value", F.lit("2.25").cast("decimal(20,2)")),
    }
    assert accounts(joined.extract_lms(tables)) == {
        "5": {"password": "pin", "1.GID": "3", "1.REGISTRATION": "1970-01-02", "1.DISABLE": "0", "3.ADDRESS_STREET": "address", "3.COMMENTS": "message", "3.EMAIL": "email",
              "3.FIO": "lastname", "3.PHONE": "phone1", "3.ZIP": "zip", "3.CITY": "city", "4.TP_ID": "8", "5.SUM": "2.25"}
    }


def test_target_kind_balances(spark):
    users = table(
        spark, "uid:int id bill_id:int company_id:int credit:int password activate expire gid reduction registration disable",
        (1, "own", 11, 0, 0, "pw", "a", "e", "g", "r", "d", "0"), (2, "firm", 12, 5, 0, "pw", "a", "e", "g", "r", "d", "0"), (3, "both", 13, 5, 7, "pw", "a", "e", "g", "r", "d", "0"),
    )
    personal = "fio phone email country_id address_street address_build address_flat zip city comments contract_id contract_date contract_sufix pasport_num pasport_date pasport_grant"
    tables = {
        "users": users,
        "bills": table(spark, "id:int deposit:int", (11, 1), (12, 2), (13, 3), (50, 500)),
        "companies": table(spark, "id:int bill_id:int credit:int", (5, 50, 90)),
        "users_pi": named(spark, personal).withColumn("uid", F.lit(1)),
        "dv_main": table(spark, "uid:int tp_id ip:long CID filter_id", (1, "4", 167772161, "mac", "f")),
    }
    got = accounts(joined.extract_target_kind(tables))
    common = {"password": "pw", "1.ACTIVATE": "a", "1.EXPIRE": "e", "1.GID": "g", "1.REDUCTION": "r", "1.REGISTRATION": "d", "1.DISABLE": "0", "5.DESCRIBE": "Migration"}
    details = {f"3.{name.upper()}": name for name in personal.split()}
    assert got["own"] == common | details | {"1.COMPANY_ID": "0", "1.CREDIT": "0", "4.CID": "mac", "4.IP": "10.0.0.1", "4.TP_ID": "4", "4.FILTER_ID": "f", "5.SUM": "1"}
    assert got["firm"] == common | {"1.COMPANY_ID": "5", "1.CREDIT": "90", "5.SUM": "500"}
    assert got["both"] == common | {"1.COMPANY_ID": "5", "1.CREDIT": "7", "5.SUM": "500"}


def test_ebs(spark):
    text = (
        "password credit account_group_id created street house room region city postcode house_bulk row entrance comment contract email fullname phone_m passport "
        "passport_date passport_given private_passport_number passportdislocate vlan ballance"
    )
    row = named(spark, text)
    who = table(spark, "id:int username status:int deleted", (1, "a", 1, None), (2, "lost", 4, None), (3, "off", 2, None), (4, "gone", 1, "2020"), (5, "test", 1, None))
    tables = {
        "account": who.crossJoin(row),
        "accounttarif": table(
            spark, "account_id:int tarif_id:int datetime:timestamp",
            (1, 6, at(2024, 1, 1)), (1, 7, at(2025, 1, 1)), (1, 99, at(2025, 6, 1)), (1, 6, at(2026, 3, 1)), (1, 7, at(2026, 4, 1)),
            (2, 99, at(2025, 1, 1)), (3, 6, at(2025, 1, 1)), (4, 6, at(2025, 1, 1)), (5, 28, at(2025, 1, 1)),
        ),
        "tariff": table(spark, "id:int name", (6, "Six"), (7, "Seven"), (28, "Test")),
        "subaccount": table(spark, "id:int account_id:int password vpn_ip_address", (2, 1, "late", "x"), (1, 1, "net", "10.0.0.1")),
        "accounthardware": table(spark, "id:int account_id:int hardware_id:int datetime comment returned", (1, 1, 3, "when", "why", "back")),
        "hardware": table(spark, "id:int model_id name sn", (3, "m", "router", "s1")),
    }
    fields = {
        "password": "password", "1.CREDIT": "credit", "1.GID": "account_group_id", "1.REGISTRATION": "created", "1.DISABLE": "1", "3.ADDRESS_STREET": "street",
        "3.ADDRESS_BUILD": "house", "3.ADDRESS_FLAT": "room", "3.DISTRICT": "region", "3.CITY": "city", "3.ZIP": "postcode", "3._ADDRESS_HOUSE_BULK": "house_bulk",
        "3.FLOOR": "row", "3.ENTRANCE": "entrance", "3.COMMENTS": "comment", "3.CONTRACT_ID": "contract", "3.EMAIL": "email", "3.FIO": "fullname", "3.PHONE": "phone_m",
        "3.PASPORT_NUM": "passport", "3.PASPORT_DATE": "passport_date", "3.PASPORT_GRANT": "passport_given", "3.TAX_NUMBER": "private_passport_number",
        "3._PASPORT_REG": "passportdislocate", "3._HARDWARE_DATE": "when", "3._HARDWARE_MODEL_ID": "m", "3._HARDWARE_NAME": "router", "3._HARDWARE_SN": "s1",
        "3._HARDWARE_COMMENT": "why", "3._HARDWARE_RETURNED": "back", "4.VLAN": "vlan", "4.PASSWORD": "net", "4.IP": "10.0.0.1", "4.TP_NUM": "7", "4.TP_NAME": "Seven",
        "4.CHANGE_TP_NAME": "Six", "4.CHANGE_TP_DATE": "2026-03-01 00:00:00", "5.SUM": "ballance",
    }
    assert accounts(joined.extract_ebs(tables, AS_OF, excluded_tariff=28)) == {"a": fields}
    assert set(accounts(joined.extract_ebs(tables, AS_OF))) == {"a", "test"}


def test_carbon5(spark):
    unit = 10_000_000_000
    tables = {
        "ABONENTS": table(
            spark, "ID:int CONTRACT_NUMBER CREATE_DATE:timestamp NAME SMS EMAIL HOME_ID:int ACCOUNT_ID:int TARIF_ID:int LOYALTY_ID:int",
            (1, "c1", at(2020, 2, 3), "Name", "050", "mail", 2, 3, 4, 5), (2, "c2", at(2020, 2, 3), "Dropped", None, None, 2, 3, 44, 5), (3, "c3", at(2020, 2, 3), "Plain", None, None, None, None, 44, None),
        ),
        "USERS": table(
            spark, "ABONENT_ID:int LOGIN GEN_PWD IP:long PULL_ID:int",
            (1, "net", "pw", 167772161, 6), (1, "tv", "tvpw", None, None), (2, "10-20", "pw", 167772162, 6), (3, "plain", None, 167772163, None),
        ),
        "HOMES": table(spark, "ID:int COUNTRY REGION CITY STREET S_NUMBER", (2, "Land", "Region", "Town", "Main", "12")),
        "ADMIN_ACCOUNTS": table(spark, "ID:int OSTATOK:long DEBIT:long CREDIT:long", (3, 5 * unit, 2 * unit, unit // 2)),
        "IP_PULL": table(spark, "PULL_ID:int NAME", (6, "pool")),
        "USERS_USLUGA": table(
            spark, "ABONENT_ID:int USLUGA_ID:int NEXT_DATE:timestamp ENABLED:int DELETED:int",
            (1, 7, at(2026, 3, 1), 1, 0), (1, 8, at(2026, 2, 1), 1, 0), (1, 9, at(2025, 2, 1), 1, 1),
        ),
        "USLUGA": table(spark, "ID:int NAME SUMMA:long", (7, "Bundled", unit), (8, "Alone", 3 * unit), (9, "Off", unit)),
        "TARIF_USERS_USLUGA": table(spark, "USLUGA_ID:int TARIF_ID:int", (7, 4)),
        "TARIF": table(spark, "ID:int", (4,)),
        "ATTRIBUTE_VALUES": table(spark, "ABONENT_ID:int ATTRIBUTE_ID:int ATTRIBUTE_VALUE", (1, 14, "AB"), (1, 13, "123"), (1, 16, "office"), (1, 17, "05.06.99")),
        "LOYALTYS": table(spark, "ID:int NAME", (5, "Gold")),
    }
    got = accounts(carbon.extract_carbon5(tables, AS_OF))
    assert {k: v for k, v in got["net"].items() if k not in ("5.SUM", "12.TP_SUM")} == {
        "password": "pw", "1.ACTIVATE": "2026-01-02", "1.REDUCTION": "Gold", "3.CONTRACT_ID": "c1", "3.CONTRACT_DATE": "2020-02-03", "3.FIO": "Name", "3._COUNTRY": "Land",
        "3._REGION": "Region", "3.CITY": "Town", "3.ADDRESS_STREET": "Main", "3.ADDRESS_BUILD": "12", "3.PHONE": "050", "3.EMAIL": "mail", "3.PASPORT_NUM": "AB123",
        "3.PASPORT_GRANT": "office", "3.PASPORT_DATE": "1999-06-05", "4.LOGIN": "net", "4.PASSWORD": "pw", "4.TP_NUM": "4", "4.IP": "10.0.0.1", "4.IP_POOL": "pool",
        "11.IPTV_LOGIN": "tv", "11.IPTV_PASSWORD": "tvpw", "12.TP_ID": "8", "12.TP_NAME": "Alone",
    }
    assert (float(got["net"]["5.SUM"]), float(got["net"]["12.TP_SUM"])) == (6.5, 3.0)
    # A login of digits with a dash is dropped, a tariff that doesn't exist gives no number.
    assert set(got) == {"net", "plain"} and "4.TP_NUM" not in got["plain"] and got["plain"]["password"] == "xxxx"


def test_nodeny_extended(spark):
    users = named(spark, "name passwd contract fio comment").select(
        "*", *[F.lit(n).alias(c) for c, n in {"id": 1, "grp": 3, "discount": 10, "contract_date": 86400, "paket": 6, "next_paket": 7, "srvs": 5, "paket3": 4, "next_paket3": 8, "switch": 5, "ip": 167772161, "balance": 20}.items()]
    )
    attributes = nodeny.NODENY_EXTENDED_ATTRIBUTES
    values = [(1, a, 1, "old") for a in attributes] + [(1, a, 2, "37" if a == 21 else f"value {a}") for a in attributes]
    tables = {
        "users": users,
        "dopvalues": table(spark, "parent_id:int dopfield_id:int line_id:int field_value", *values),
        "user_grp": table(spark, "grp_id:int grp_name", (3, "Group")),
        "plans2": table(spark, "id:int name", (6, "Six"), (7, "Seven")),
        "plans3": table(spark, "id:int name", (4, "TV")),
        "vlan2user": table(spark, "id:int high_vlan:int low_vlan:int", (1, 100, 7)),
        "p_switch_f": table(spark, "switch:int ip name bras mac serial", (5, "10.0.0.5", "sw", "bras", "mac", "serial")),
        "regions": table(spark, "id:int name", (9, "North")),
        "p_street": table(spark, "street:int name_street region:int", (37, "м. Нове вул. Садова", 9), (38, "Other", 8)),
        "hlstv_device": table(spark, "mid:int uuid url", (1, "dev", "list")),
    }
    expected = {name: f"value {a}" for a, name in attributes.items()} | {
        "login": "name", "password": "passwd", "1.UID": "1", "1.GID": "3", "1.GID_NAME": "Group", "1.REDUCTION": "10", "3.CONTRACT_DATE": "1970-01-02", "3.CONTRACT_ID": "contract",
        "3.FIO": "fio", "3.COMMENTS": "comment", "3._DISTRICT": "North", "3.CITY": "м. Нове", "3.ADDRESS_STREET": "Садова", "4.IP": "10.0.0.1", "4.SERVER_VLAN": "100", "4.VLAN": "7",
        "4.NAS_IP": "10.0.0.5", "4.NAS_NAME": "sw", "4.NAS_DESCRIBE": "bras", "4.NAS_MAC": "mac", "4.NAS_IDENTIFIER": "serial", "5.SUM": "20", "11.TP_ID": "4", "11.TP_NAME": "TV",
        "11.SUBSCRIBE_ID": "dev", "11.PLAYLIST": "list", "11.CHANGE_TP_NAME": "8", "3._EXTRA_SERVICE": "5", "3._NEXT_PAKET": "7", "4.TP_NAME": "Six",
        "13.DATE": "2026-01-01", "13.TP_NAME": "Seven",
    }
    assert [r.asDict() for r in nodeny.extract_nodeny_extended(tables, at(2025, 12, 31)).collect()] == [expected]


def test_nodeny_plus(spark):
    users = named(spark, "passwd contract fio comment").select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("id"))
    users = users.select("*", F.concat(F.lit("u"), "id").alias("name"), F.lit(3).alias("grp"), F.lit(10).alias("discount"), F.lit(86400).alias("contract_date"))
    tables = {
        "users": users.withColumn("balance", F.lit("20").cast("decimal(20,6)")),
        "pays": table(spark, "id:long mid:int cash:int time:int type:int category:int", (1, 1, 5, 86400, 10, 1000), (2, 1, 2, 172800, 20, 1000), (3, 1, 99, 0, 10, 1)),
        "users_services": table(spark, "uid:int service_id:int", (1, 8), (1, 7)),
        "services": table(spark, "service_id:int title", (7, "Seven"), (8, "Eight")),
        "ip_pool": table(spark, "uid:int ip:long", (1, 167772162), (1, 167772161)),
        "data0": table(spark, "uid:int _adr_city _adr_street _adr_house _adr_room _adr_telefon", (1, "Old", "м. Нове вул. Садова", "5", "6", "050"), (2, "Old", "Lane", "7", "8", "051")),
    }
    got = {r["login"]: r.asDict() for r in nodeny.extract_nodeny_plus(tables).collect()}
    money = {k: float(got["u1"].pop(k)) for k in ("1.CREDIT", "3._SUM1", "3._SUM2", "5.SUM")}
    assert money == {"1.CREDIT": 7, "3._SUM1": 20, "3._SUM2": 7, "5.SUM": 13}
    assert got["u1"] == {
        "login": "u1", "password": "passwd", "1.UID": "1", "1.GID": "3", "1.REDUCTION": "10", "1.CREDIT_DATE": "1970-01-03 00:00:00", "3.CONTRACT_DATE": "1970-01-02",
        "3.CONTRACT_ID": "contract", "3.FIO": "fio", "3.COMMENTS": "comment", "3.CITY": "м. Нове", "3.ADDRESS_STREET": "Садова", "3.ADDRESS_BUILD": "5", "3.ADDRESS_FLAT": "6",
        "3.PHONE": "050", "4.IP": "10.0.0.1", "4.TP_NAME": "Seven",
    }
    assert (got["u2"]["3.CITY"], got["u2"]["3.ADDRESS_STREET"], float(got["u2"]["5.SUM"]), got["u2"]["4.IP"]) == ("Old", "Lane", 20, None)


def test_target_loads(spark):
    text = "login groups password depozit datetime first_name second_name third_name email comment pass_data pass apartment house actual category killed"
    abon = named(spark, text).withColumn("depozit", F.lit("2.5")).select("*", F.lit(5).alias("id"), F.lit(1).alias("state"), F.lit(3).alias("street"), F.lit(8).alias("tarif"))
    core = loads.migrate_core_tables(abon, table(spark, "id:int name comment", (2, "Group", "about")))
    one = lambda df: {k: str(v) for k, v in df.first().asDict().items()}
    assert one(core["users"]) == {"uid": "5", "id": "login", "gid": "groups", "disable": "1", "bill_id": "5", "registration": "datetime", "password": "password"}
    assert one(core["bills"]) == {"id": "5", "uid": "5", "deposit": "2.500000", "registration": "datetime"}
    assert one(core["groups"]) == {"gid": "2", "name": "Group", "descr": "about"}

    people = loads.migrate_personal_info(abon, table(spark, "id:int street", (3, "Main"), (4, "Other")))
    expected = {
        "uid": "5", "fio": "first_name", "fio2": "second_name", "fio3": "third_name", "email": "email", "comments": "comment", "pasport_grant": "pass_data", "pasport_num": "pass",
        "address_flat": "apartment", "address_build": "house", "address_street": "Main", "contract_id": "5", "_actual_mob": "actual", "_connection_type": "category", "location_id": "0",
    }
    assert one(people) == expected
    streets, builds = table(spark, "id:int name", (1, "Other"), (2, "Main")), table(spark, "id:int street_id:int number", (6, 1, "house"), (7, 2, "house"), (8, 2, "x"))
    assert one(loads.backfill_locations(people, streets, builds)) == expected | {"location_id": "7"}
    assert one(loads.backfill_locations(people.withColumn("location_id", F.lit(3)), streets, builds)) == expected | {"location_id": "3"}

    services = table(spark, "uid:int tp_id:long", (5, 1), (6, 2))
    for plans, tariff in ((table(spark, "id:int tp_id:long", (8, 80)), 80), (table(spark, "id:int tp_id:long", (8, None)), loads.FALLBACK_TARIFF), (table(spark, "id:int tp_id:long", (9, 90)), 1)):
        assert dict(map(tuple, loads.assign_service_tariffs(services, abon, plans).select("uid", "tp_id").collect())) == {5: tariff, 6: 2}
    fee = loads.migrate_fees(table(spark, "user:int tarif:int date_start summa", (5, 8, "day", "4")))
    assert one(fee) == {"uid": "5", "bill_id": "5", "dsc": "8", "date": "day", "sum": "4.000000", "last_deposit": "4.000000"}
