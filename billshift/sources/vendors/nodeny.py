"""NoDeny-style source: subscribers, versioned attributes, ledger and plans.

The extract builds one account row per subscriber. One-to-many children (the
attribute rows and the ledger) are reduced to one row per subscriber *before*
they are joined, so no join multiplies rows and no subscriber's ledger is
funnelled through one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.dates import epoch_to_iso_date, utc_datetime
from billshift.functions.masks import set_bit_positions
from billshift.functions.net import int_to_ip
from billshift.operators.address import split_city_street, street_id
from billshift.operators.attributes import pivot_attributes
from billshift.operators.ledger import temporary_credit
from billshift.operators.tariffs import active_subscription, scheduled_tariff_change

# Attribute id -> target field, classic NoDeny site profile.
NODENY_ATTRIBUTES = {
    1: "3.SPEED_IN",
    2: "3.SPEED_OUT",
    3: "3._TCP_24",
    4: "4.CID",
    5: "3._FIELD_5",
    6: "3.ADDRESS_BUILD",
    7: "3._DOFIELD_7",
    8: "3.ADDRESS_FLAT",
    9: "3.PHONE",
    10: "3._COMMENTS",
    14: "3._CHECK_LINE",
    15: "3.PASPORT_NUM",
    16: "3.TAX_NUMBER",
    17: "3.REG_ADDRESS",
    19: "3.EMAIL",
    20: "3._PON",
    21: "3.ADDRESS_BLOCK",
    22: "3._SKIP_SMS",
    23: "3._PHONE2",
    24: "3._IPTV_MAC",
    25: "3.SWITCH_PASSWORD",
    27: "3._PASPORT_INFO",
    28: "3._ADS_POINT",
    29: "3._NEXT_IPTV_TP",
    30: "3._MEDIA_PLAYER",
    31: "3._ROUTER",
    32: "3._NEXT_INTERNET_TP",
    33: "3._CONNECT_PRICE",
    34: "3._BUILD_TYPE",
    35: "3._USER_TYPE",
    36: "3._REFERRER",
    37: "3._IPTV_TP",
    38: "3._SPEED_CONNECT",
    39: "3._CPE_UNITS",
}

# Attribute id -> target field, second (extended) NoDeny site profile.
NODENY_EXTENDED_ATTRIBUTES = {
    4: "4.CID",
    13: "3._SKIP_SMS",
    14: "3._PHONE3",
    20: "3._CPE_UNITS",
    21: "3.ADDRESS_STREET",
    22: "3.ADDRESS_BUILD",
    23: "3.FLOOR",
    24: "3.ADDRESS_FLAT",
    25: "3.PHONE",
    26: "3._COMMENTS",
    27: "3._ADDRESS_BLOCK",
    28: "3.ENTRANCE",
    29: "3._CELL_PHONE",
    32: "3._SEX",
    33: "3.BIRTH_DATE",
    35: "3._USER_TYPE",
    36: "4.NAS_STATUS",
    45: "4.PORT",
    58: "3.EMAIL",
    62: "3._SN_ONU",
    63: "3._ONU_MAC",
    85: "3.PASPORT_NUM",
    86: "3.PASPORT_GRANT",
    87: "3.PASPORT_DATE",
    88: "3.REG_ADDRESS",
    91: "3._PHONE2",
}

STREET_ATTRIBUTE = 5


def _names(df: DataFrame, key: str, name: str, alias_key: str, alias_name: str) -> DataFrame:
    return df.select(F.col(key).alias(alias_key), F.col(name).alias(alias_name))


def nodeny_account_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One account record per subscriber, with snake-case columns.

    Identity, group, tariffs, contract, ledger credit and net balance, and the
    latest MAC, address and contact attributes.
    """
    users, eav = tables["users"], tables["dopvalues"]
    wide = pivot_attributes(eav, {4: "cid", 5: "_street_attr", 6: "build", 8: "flat", 9: "phone", 19: "email"})
    credit = temporary_credit(users, tables["pays"]).select(F.col("id").alias("_cid"), "credit", "credit_date", "sum")
    groups = _names(tables["user_grp"], "grp_id", "grp_name", "_gid", "gid_name")
    plans = _names(tables["plans2"], "id", "name", "_pid", "tp_name")
    iptv = _names(tables["plans3"], "id", "name", "_p3id", "iptv_tp_name")
    streets = _names(tables["p_street"], "street", "name_street", "_sid", "street")

    u = users.join(groups, users["grp"] == groups["_gid"], "left")
    u = u.join(plans, u["paket"] == plans["_pid"], "left")
    u = u.join(iptv, u["paket3"] == iptv["_p3id"], "left")
    u = u.join(credit, u["id"] == credit["_cid"], "left")
    u = u.join(wide, u["id"] == wide["parent_id"], "left")
    u = u.join(streets, street_id(F.col("_street_attr")) == streets["_sid"], "left")
    return u.select(
        F.col("id").alias("uid"),
        F.col("name").alias("login"),
        F.col("passwd").alias("password"),
        F.col("grp").alias("gid"),
        "gid_name",
        F.col("discount").alias("reduction"),
        F.col("contract").alias("contract_id"),
        epoch_to_iso_date("contract_date").alias("contract_date"),
        "fio",
        F.col("comment").alias("comments"),
        int_to_ip("ip").alias("ip"),
        "tp_name",
        "iptv_tp_name",
        "credit",
        "credit_date",
        "sum",
        F.col("balance").cast("decimal(20,6)").alias("sum1"),
        "cid",
        "street",
        "build",
        "flat",
        "phone",
        "email",
    )


def extract_nodeny(tables: Mapping[str, DataFrame], as_of, attributes: Mapping[int, str] = NODENY_ATTRIBUTES) -> DataFrame:
    """Account frame (wire-named fields) of a NoDeny-style source, one row per subscriber."""
    users, eav = tables["users"], tables["dopvalues"]
    mapping = dict(attributes)
    mapping[STREET_ATTRIBUTE] = mapping.get(STREET_ATTRIBUTE, "3._FIELD_5")
    wide = pivot_attributes(eav, mapping)
    credit = temporary_credit(users, tables["pays"]).select(F.col("id").alias("_cid"), "credit", "credit_date", "sum")
    plans = _names(tables["plans2"], "id", "name", "_pid", "_tp_name")
    iptv = _names(tables["plans3"], "id", "name", "_p3id", "_iptv_name")
    streets = split_city_street(tables["p_street"].select("street", "name_street"), "name_street").select(
        F.col("street").alias("_sid"), F.col("city").alias("_city"), F.col("street_name").alias("_street")
    )
    change = scheduled_tariff_change(users, tables["pays"], tables["plans2"], as_of).select(
        F.col("id").alias("_chid"), F.col("date").alias("_ch_date"), F.col("tp_name").alias("_ch_name")
    )

    u = users.join(plans, users["paket"] == plans["_pid"], "left")
    u = u.join(iptv, u["paket3"] == iptv["_p3id"], "left")
    u = u.join(credit, u["id"] == credit["_cid"], "left")
    u = u.join(change, u["id"] == change["_chid"], "left")
    u = u.join(wide, u["id"] == wide["parent_id"], "left")
    street_field = mapping[STREET_ATTRIBUTE]
    u = u.join(streets, street_id(F.col(f"`{street_field}`")) == streets["_sid"], "left")

    attr_cols = sorted(set(mapping.values()))
    return u.select(
        F.col("name").alias("login"),
        F.col("passwd").alias("password"),
        F.col("id").cast("string").alias("1.UID"),
        F.col("grp").cast("string").alias("1.GID"),
        F.col("discount").cast("string").alias("1.REDUCTION"),
        F.col("credit").cast("string").alias("1.CREDIT"),
        utc_datetime("credit_date").alias("1.CREDIT_DATE"),
        epoch_to_iso_date("contract_date").alias("3.CONTRACT_DATE"),
        F.col("contract").alias("3.CONTRACT_ID"),
        F.col("fio").alias("3.FIO"),
        F.col("comment").alias("3.COMMENTS"),
        F.col("start_day").cast("string").alias("3._STARTDAY"),
        F.col("srvs").cast("string").alias("3._EXTRA_SERVICE"),
        F.col("next_paket").cast("string").alias("3._NEXT_PAKET"),
        F.col("balance").cast("string").alias("3._SUM1"),
        F.col("credit").cast("string").alias("3._SUM2"),
        F.col("_city").alias("3.CITY"),
        F.col("_street").alias("3.ADDRESS_STREET"),
        *[F.col(f"`{c}`") for c in attr_cols],
        int_to_ip("ip").alias("4.IP"),
        F.col("_tp_name").alias("4.TP_NAME"),
        F.col("sum").cast("string").alias("5.SUM"),
        set_bit_positions("srvs").alias("9.TP_NAMES"),
        F.col("_iptv_name").alias("11.TP_NAME"),
        F.col("next_paket3").cast("string").alias("11.CHANGE_TP_NAME"),
        F.col("_ch_date").alias("13.DATE"),
        F.col("_ch_name").alias("13.TP_NAME"),
    )



def extract_nodeny_extended(tables: Mapping[str, DataFrame], as_of=None, attributes: Mapping[int, str] = NODENY_EXTENDED_ATTRIBUTES) -> DataFrame:
    """Second NoDeny site profile: other attribute ids plus switch, VLAN, region and IPTV device.

    The raw balance is the sum; there are no ledger fields. A chosen next
    tariff starts with the month after ``as_of``. With ``as_of`` and a
    ``usrvs`` table, a subscriber without an IPTV plan gets the name of a
    subscription that has not expired.
    """
    users = tables["users"]
    wide = pivot_attributes(tables["dopvalues"], attributes)
    groups = _names(tables["user_grp"], "grp_id", "grp_name", "_gid", "_grp_name")
    iptv = _names(tables["plans3"], "id", "name", "_p3id", "_iptv_name")
    plans = _names(tables["plans2"], "id", "name", "_pid", "_tp_name")
    next_plans = _names(tables["plans2"], "id", "name", "_npid", "_next_name")
    vlans = tables["vlan2user"].select(F.col("id").alias("_vid"), "high_vlan", "low_vlan")
    switches = tables["p_switch_f"].select(
        F.col("switch").alias("_sw"), F.col("ip").alias("_sw_ip"), F.col("name").alias("_sw_name"), "bras", F.col("mac").alias("_sw_mac"), "serial"
    )
    regions = tables["regions"].select(F.col("id").alias("_rid"), F.col("name").alias("_region"))
    streets = split_city_street(tables["p_street"].select("street", "name_street", "region"), "name_street").select(
        F.col("street").alias("_sid"), F.col("region").alias("_street_region"), F.col("city").alias("_city"), F.col("street_name").alias("_street")
    )
    devices = tables["hlstv_device"].groupBy("mid").agg(F.min(F.struct("uuid", "url")).alias("_dev"))

    u = users.join(groups, users["grp"] == groups["_gid"], "left").join(iptv, F.col("paket3") == F.col("_p3id"), "left")
    u = u.join(plans, F.col("paket") == F.col("_pid"), "left").join(next_plans, F.col("next_paket") == F.col("_npid"), "left")
    u = u.join(wide, u["id"] == wide["parent_id"], "left")
    u = u.join(vlans, u["id"] == vlans["_vid"], "left").join(switches, u["switch"] == switches["_sw"], "left")
    street_field = attributes.get(21, "3.ADDRESS_STREET")
    u = u.join(streets, street_id(F.col(f"`{street_field}`")) == streets["_sid"], "left").join(regions, F.col("_street_region") == F.col("_rid"), "left")
    u = u.join(devices, u["id"] == devices["mid"], "left")
    if as_of is not None and "usrvs" in tables:
        tv = active_subscription(users, tables["plans3"], tables["usrvs"], as_of).select(F.col("id").alias("_tv_id"), F.col("tp_name").alias("_tv_name"))
        u = u.join(tv, u["id"] == tv["_tv_id"], "left").withColumn("_iptv_name", F.col("_tv_name"))
    attr_cols = sorted(set(attributes.values()) - {street_field})
    next_month = None if as_of is None else f"{as_of.year + as_of.month // 12}-{as_of.month % 12 + 1:02d}-01"
    return u.select(
        F.col("name").alias("login"),
        F.col("passwd").alias("password"),
        F.col("id").cast("string").alias("1.UID"),
        F.col("grp").cast("string").alias("1.GID"),
        F.col("_grp_name").alias("1.GID_NAME"),
        F.col("discount").cast("string").alias("1.REDUCTION"),
        epoch_to_iso_date("contract_date").alias("3.CONTRACT_DATE"),
        F.col("contract").alias("3.CONTRACT_ID"),
        F.col("fio").alias("3.FIO"),
        F.col("comment").alias("3.COMMENTS"),
        F.col("srvs").cast("string").alias("3._EXTRA_SERVICE"),
        F.col("next_paket").cast("string").alias("3._NEXT_PAKET"),
        F.col("_region").alias("3._DISTRICT"),
        F.col("_city").alias("3.CITY"),
        F.col("_street").alias("3.ADDRESS_STREET"),
        *[F.col(f"`{c}`") for c in attr_cols],
        int_to_ip("ip").alias("4.IP"),
        F.col("_tp_name").alias("4.TP_NAME"),
        F.col("high_vlan").cast("string").alias("4.SERVER_VLAN"),
        F.col("low_vlan").cast("string").alias("4.VLAN"),
        F.col("_sw_ip").alias("4.NAS_IP"),
        F.col("_sw_name").alias("4.NAS_NAME"),
        F.col("bras").alias("4.NAS_DESCRIBE"),
        F.col("_sw_mac").alias("4.NAS_MAC"),
        F.col("serial").alias("4.NAS_IDENTIFIER"),
        F.col("balance").cast("string").alias("5.SUM"),
        F.col("paket3").cast("string").alias("11.TP_ID"),
        F.col("_iptv_name").alias("11.TP_NAME"),
        F.col("_dev.uuid").alias("11.SUBSCRIBE_ID"),
        F.col("_dev.url").alias("11.PLAYLIST"),
        F.col("next_paket3").cast("string").alias("11.CHANGE_TP_NAME"),
        F.when(F.col("next_paket") > 0, F.lit(next_month).cast("string")).alias("13.DATE"),
        F.when(F.col("next_paket") > 0, F.col("_next_name")).alias("13.TP_NAME"),
    )


def extract_nodeny_plus(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NoDeny Plus users with service title, pool IP, flat address table and net balance.

    Temporary credit counts every category 1000 ledger row (no type check).
    The first service and pool address by id are taken when there are several.
    A city in front of the street's marker replaces the address table's city.
    """
    users = tables["users"]
    credit = temporary_credit(users, tables["pays"], require_type=False).select(F.col("id").alias("_cid"), "credit", "credit_date", "sum")
    titles = tables["users_services"].join(tables["services"], "service_id", "left")
    service = titles.groupBy("uid").agg(F.min(F.struct("service_id", "title")).alias("_svc"))
    pool = tables["ip_pool"].groupBy(F.col("uid").alias("_pool_uid")).agg(F.min("ip").alias("_pool_ip"))
    addr = split_city_street(tables["data0"].withColumnRenamed("uid", "_a_uid"), "_adr_street")
    u = users.join(credit, users["id"] == credit["_cid"], "left").join(service, users["id"] == service["uid"], "left")
    u = u.join(pool, u["id"] == pool["_pool_uid"], "left").join(addr, u["id"] == addr["_a_uid"], "left")
    return u.select(
        F.col("name").alias("login"),
        F.col("passwd").alias("password"),
        F.col("id").cast("string").alias("1.UID"),
        F.col("grp").cast("string").alias("1.GID"),
        F.col("discount").cast("string").alias("1.REDUCTION"),
        F.col("credit").cast("string").alias("1.CREDIT"),
        utc_datetime("credit_date").alias("1.CREDIT_DATE"),
        epoch_to_iso_date("contract_date").alias("3.CONTRACT_DATE"),
        F.col("contract").alias("3.CONTRACT_ID"),
        F.col("fio").alias("3.FIO"),
        F.col("comment").alias("3.COMMENTS"),
        F.col("balance").cast("string").alias("3._SUM1"),
        F.col("credit").cast("string").alias("3._SUM2"),
        F.coalesce("city", "_adr_city").alias("3.CITY"),
        F.col("street_name").alias("3.ADDRESS_STREET"),
        F.col("_adr_house").alias("3.ADDRESS_BUILD"),
        F.col("_adr_room").alias("3.ADDRESS_FLAT"),
        F.col("_adr_telefon").alias("3.PHONE"),
        int_to_ip("_pool_ip").alias("4.IP"),
        F.col("_svc.title").alias("4.TP_NAME"),
        F.col("sum").cast("string").alias("5.SUM"),
    )
