"""Mikrobill and LANBilling: packed text columns, two address chains and device options."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billshift.functions.dates import stop_date
from billshift.functions.masks import packed_field
from billshift.functions.money import normalize_money
from billshift.functions.net import binary_to_ip
from billshift.operators.address import speed_text
from billshift.sources.vendors.fieldmap import Const, key_records, map_fields

MIGRATION_NOTE = "Migration"
# Currency suffix on Mikrobill balances (hryvnia).
MIKROBILL_CURRENCY = "Грн."
# Default order in which LANBilling group ids make the primary group.
DEFAULT_GROUP_PRIORITY = (2, 7, 5, 6)
DEFAULT_LANBILLING_PASSWORD = "lanbill_password"


def _perl_join(sep: str, *parts: Column) -> Column:
    """Join parts like text interpolation does: a missing part is empty, never NULL."""
    return F.concat_ws(sep, *[F.coalesce(p, F.lit("")) for p in parts])


def extract_mikrobill(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Mikrobill ``stat`` rows, unpacking the double-pipe packed ``otherinfo`` and ``pinfo`` columns."""
    stat = tables["stat"]

    def other(i):
        return packed_field("otherinfo", i)

    def pinfo(i):
        return packed_field("pinfo", i)

    fields = {
        "LOGIN": "user_name",
        "PASSWORD": "user_pswd",
        "1.EXPIRE": lambda: stop_date("stopdate"),
        "1.COMPANY_ID": lambda: pinfo(28),
        "1.CREDIT": lambda: other(34),
        "1.GID_NAME": "group_guid",
        "3.ADDRESS_FULL": lambda: other(2),
        "3.COMMENTS": lambda: _perl_join("\n", other(9), other(25), pinfo(26)),
        "3.CONTRACT_ID": "contract",
        "3.EMAIL": lambda: other(4),
        "3.FIO": "FIO",
        "3.PHONE": lambda: other(3),
        "3.PASPORT_NUM": lambda: _perl_join(" ", pinfo(21), pinfo(22), pinfo(23)),
        "3.PASPORT_DATE": lambda: pinfo(20),
        "4.CID": lambda: other(6),
        "4.CPE_MAC": lambda: other(6),
        "4.IP": lambda: F.replace(F.col("usrip"), F.lit(";"), F.lit("")),
        "4.SPEED": lambda: speed_text("spdlim"),
        "4.TP_NAME": "tarif",
        "4.INTERNET_SKIP_FEE": Const(1),
        "5.SUM": lambda: normalize_money("ballance", suffix=MIKROBILL_CURRENCY),
        "5.DESCRIBE": Const(MIGRATION_NOTE),
        "_order": "user_name",
    }
    return key_records(map_fields(stat, fields), None).drop("_order")


#: Source tables whose rows a merged LANBilling export holds, with the column that is their key if it isn't record_id.
LANBILLING_TABLES = {
    "agreements": None,
    "usergroups_staff": None,
    "accounts_addr": None,
    "vgroups_addr": None,
    "staff": None,
    "ports": None,
    "usergroups": None,
    "tarifs": None,
    "address_city": "city",
    "address_street": "street",
    "address_building": "building",
    "address_flat": "flat",
    "vlans": "vlan_id",
    "devices_options": None,
}


def lanbilling_tables(accounts: DataFrame, vgroups: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
    """The tables :func:`extract_lanbilling` reads, from an export that keeps all but the first two in one table (``source_table`` tells them apart)."""
    tables = {"accounts": accounts, "vgroups": vgroups}
    for name, key in LANBILLING_TABLES.items():
        rows = records.filter(F.col("source_table") == name)
        tables[name] = rows.withColumn("record_id", F.col(key)) if key else rows
    return tables


def _address_chain(addr: DataFrame, key: str, dims: Mapping[str, DataFrame], prefix: str) -> DataFrame:
    """Resolve one address table's ids to names: (key, full, city, street, building, zip, flat).

    An owner with several addresses has one row: the one with the lowest city, street, building and flat.
    """
    first = addr.groupBy(F.col(key).alias(f"{prefix}key")).agg(F.min(F.struct("city", "street", "building", "flat", "address")).alias("_a"))
    a = first.select(f"{prefix}key", F.col("_a.address").alias(f"{prefix}full"), "_a.city", "_a.street", "_a.building", "_a.flat")
    for dim, col in (("address_city", "city"), ("address_street", "street"), ("address_flat", "flat")):
        d = dims[dim].select(F.col("record_id").alias(f"{prefix}{col}_id"), F.col("name").alias(f"{prefix}{col}"))
        a = a.join(d, a[col] == d[f"{prefix}{col}_id"], "left").drop(f"{prefix}{col}_id")
    b = dims["address_building"].select(F.col("record_id").alias(f"{prefix}b_id"), F.col("name").alias(f"{prefix}building"), F.col("idx").alias(f"{prefix}zip"))
    a = a.join(b, a["building"] == b[f"{prefix}b_id"], "left").drop(f"{prefix}b_id")
    return a.drop("city", "street", "building", "flat")


def primary_group(memberships: DataFrame, priority: Sequence[int] = DEFAULT_GROUP_PRIORITY) -> DataFrame:
    """(uid, _gids, _primary): comma list of distinct group ids ('0' with none) and the first
    priority group the account is in (exact membership)."""
    groups = memberships.groupBy("uid").agg(F.array_sort(F.collect_set(F.coalesce("group_id", F.lit(0)))).alias("_set"))
    prio = F.array(*[F.lit(p).cast("long") for p in priority])
    first = F.get(F.filter(prio, lambda p: F.array_contains(F.col("_set"), p)), 0)
    return groups.select("uid", F.array_join("_set", ",").alias("_gids"), first.alias("_primary"))


def extract_lanbilling(
    tables: Mapping[str, DataFrame],
    login_like: str | None = None,
    tariffs: Sequence[int] | None = None,
    limit: int | None = None,
    group_priority: Sequence[int] = DEFAULT_GROUP_PRIORITY,
) -> DataFrame:
    """One row per LANBilling account and unarchived service.

    Companies (type 1) take login, password, address and description from the
    service; people from the account, with the login lower-cased. Logins keep
    their length; repeated ones become login__2, login__3...
    """
    acc, vg = tables["accounts"], tables["vgroups"].filter(F.col("archive") == 0)
    if login_like is not None:
        acc = acc.filter(F.col("login").like(login_like))
    if tariffs is not None:
        vg = vg.filter(F.col("tar_id").isin(list(tariffs)))
    dims = {k: tables[k] for k in ("address_city", "address_street", "address_building", "address_flat")}
    acc_addr = _address_chain(tables["accounts_addr"], "uid", dims, "_aa_")
    vg_addr = _address_chain(tables["vgroups_addr"], "vg_id", dims, "_va_")
    member = tables["usergroups_staff"]
    groups = primary_group(member, group_priority)
    group_names = tables["usergroups"].select(F.col("group_id").alias("_gn_id"), F.col("name").alias("_group_name"))
    agreements = tables["agreements"].groupBy(F.col("uid").alias("_ag_uid")).agg(F.min(F.struct("number", "code", "date", "credit", "balance")).alias("_ag"))
    tar = tables["tarifs"].select(F.col("tar_id").alias("_t_id"), F.col("descr").alias("_t_descr"))
    staff = tables["staff"].filter(F.col("archive") == 0).groupBy(F.col("vg_id").alias("_st_vg")).agg(F.min(F.struct("segment", "mask")).alias("_st"))
    ports = tables["ports"].groupBy(F.col("vg_id").alias("_po_vg")).agg(F.min(F.struct("device_id", "vlan_id", "name", "comment")).alias("_po"))
    vlans = tables["vlans"].select(F.col("record_id").alias("_vl_id"), "outer_vlan", "inner_vlan")
    opts = tables["devices_options"].groupBy(F.col("device_id").alias("_do_dev")).agg(
        F.max(F.when(F.col("name") == "Agent-Remote-Id", F.col("value"))).alias("_nas_mac"),
        F.max(F.when(F.col("name") == "IP", F.col("value"))).alias("_nas_ip"),
        F.max(F.when(F.col("name") == "Community", F.col("value"))).alias("_nas_community"),
    )

    v = vg.select(F.col("vg_id"), F.col("uid").alias("_v_uid"), F.col("login").alias("_v_login"), F.col("pass").alias("_v_pass"), F.col("descr").alias("_v_descr"), "tar_id")
    u = acc.join(v, acc["uid"] == v["_v_uid"], "inner")
    u = u.join(groups.withColumnRenamed("uid", "_g_uid"), u["uid"] == F.col("_g_uid"), "left").join(group_names, F.col("_primary") == F.col("_gn_id"), "left")
    u = u.join(agreements, u["uid"] == F.col("_ag_uid"), "left").join(acc_addr, u["uid"] == F.col("_aa_key"), "left")
    u = u.join(vg_addr, u["vg_id"] == F.col("_va_key"), "left").join(tar, u["tar_id"] == F.col("_t_id"), "left")
    u = u.join(staff, u["vg_id"] == F.col("_st_vg"), "left").join(ports, u["vg_id"] == F.col("_po_vg"), "left")
    u = u.join(vlans, F.col("_po.vlan_id") == F.col("_vl_id"), "left").join(opts, F.col("_po.device_id") == F.col("_do_dev"), "left")

    company = F.col("type") == 1

    def pick(for_company: str, for_person: str):
        return lambda: F.when(company, F.col(for_company)).otherwise(F.coalesce(F.col(for_person), F.lit("")))

    agreement_date = F.coalesce(F.col("_ag.date").cast("string"), F.lit("0000-00-00"))
    fields = {
        "LOGIN": lambda: F.when(company, F.col("_v_login")).otherwise(F.lower(F.coalesce(F.col("login"), F.lit("")))),
        "PASSWORD": lambda: F.when(company, F.col("_v_pass")).otherwise(F.coalesce(F.col("pass"), F.lit(DEFAULT_LANBILLING_PASSWORD))),
        "1.ACTIVATE": lambda: agreement_date,
        "1.REGISTRATION": lambda: agreement_date,
        "1.CREDIT": lambda: F.col("_ag.credit"),
        "1.GID": "_primary",
        "1.GID_NAME": "_group_name",
        "1.UID": lambda: F.when(company, F.lit("")).otherwise(F.col("uid").cast("string")),
        "1.COMPANY_NAME": lambda: F.when(company, F.col("name")).otherwise(F.lit("")),
        "1.COMPANY_ADDRESS_BUILD": lambda: F.coalesce("_aa_building", F.lit("")),
        "1.COMPANY_ADDRESS_FLAT": lambda: F.coalesce("_aa_flat", F.lit("")),
        "1.COMPANY_ADDRESS_STREET": lambda: F.coalesce("_aa_street", F.lit("")),
        "1.COMPANY_ADDRESS_FULL": lambda: F.coalesce("_aa_full", F.lit("")),
        "1.COMPANY_ZIP": lambda: F.coalesce("_aa_zip", F.lit("")),
        "1.COMPANY_CITY": lambda: F.coalesce("_aa_city", F.lit("")),
        "1.COMPANY_COMMENTS": "descr",
        "3._COMPANY": "type",
        "3.ADDRESS_BUILD": pick("_va_building", "_aa_building"),
        "3.ADDRESS_FLAT": pick("_va_flat", "_aa_flat"),
        "3.ADDRESS_STREET": pick("_va_street", "_aa_street"),
        "3.ADDRESS_FULL": pick("_va_full", "_aa_full"),
        "3.ZIP": pick("_va_zip", "_aa_zip"),
        "3.CITY": pick("_va_city", "_aa_city"),
        "3.COMMENTS": lambda: F.regexp_replace(F.when(company, F.col("_v_descr")).otherwise(F.col("descr")), "\n", ""),
        "3.CONTRACT_ID": lambda: F.coalesce(F.col("_ag.number"), F.lit("0")),
        "3.CONTRACT_DATE": lambda: agreement_date,
        "3._CODE": lambda: F.coalesce(F.col("_ag.code"), F.lit("")),
        "3.EMAIL": "email",
        "3.FIO": "name",
        "3.PHONE": lambda: F.coalesce(F.col("phone"), F.lit("")),
        "3._MOBILE_PHONE": "mobile",
        "3._GIDS": lambda: F.coalesce(F.col("_gids"), F.lit("0")),
        "3.PASPORT_NUM": lambda: F.concat(F.col("pass_sernum"), F.lit("-"), F.col("pass_no")),
        "3.PASPORT_DATE": lambda: F.concat(F.col("pass_issuedate"), F.lit(" "), F.col("pass_issueplace")),
        "3.PASPORT_GRANT": lambda: F.concat(F.col("pass_issuedep"), F.lit(" "), F.col("pass_issueplace")),
        "3.BIRTH_DATE": "birthdate",
        "3.TAX_NUMBER": lambda: F.coalesce(F.col("inn"), F.lit("")),
        "4.IP": lambda: binary_to_ip(F.col("_st.segment")),
        "4.NETMASK": lambda: binary_to_ip(F.col("_st.mask")),
        "4.TP_NAME": "_t_descr",
        "4.PORT": lambda: F.col("_po.name"),
        "4.COMMENTS": lambda: F.col("_po.comment"),
        "4.NAS_NAME": lambda: F.col("_po.device_id"),
        "4.NAS_MAC": "_nas_mac",
        "4.NAS_IP": "_nas_ip",
        "4.NAS_MNG_PASSWORD": "_nas_community",
        "4.SERVER_VLAN": lambda: F.coalesce(F.col("outer_vlan"), F.lit(1)),
        "4.VLAN": lambda: F.coalesce(F.col("inner_vlan"), F.lit(1)),
        "4.LOGIN": "_v_login",
        "4.PASSWORD": "_v_pass",
        "5.SUM": lambda: F.col("_ag.balance"),
        "_uid": "uid",
        "_vg": "vg_id",
    }
    mapped = map_fields(u, fields)
    if limit is not None:
        # A trial batch: the first accounts by id, then service.
        mapped = mapped.orderBy("_uid", "_vg").limit(limit)
    return key_records(mapped, ["_uid", "_vg"]).drop("_uid", "_vg")
