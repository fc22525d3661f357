"""Sources whose account record is assembled from several tables.

Target-kind (a source of the target system's own schema), ExpertBilling, UTM5
(MySQL and PostgreSQL), MikBill, Traffpro and LMS. Child tables with several
rows per account are reduced to one row per account before they are joined,
and every "pick one" uses an explicit order, so results do not depend on
partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.dates import epoch_to_iso_date
from billshift.functions.net import int_to_ip
from billshift.operators.ledger import ledger_sums
from billshift.sources.vendors.fieldmap import Const, key_records, map_fields, one_row_per_key

MIGRATION_NOTE = "Migration"


def _first_per(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str], prefix: str) -> DataFrame:
    """(key, prefix+col...) from the row with the lowest ``order`` per key."""
    pick = df.groupBy(key).agg(F.min(F.struct(*[F.col(o) for o in order], *[F.col(c).alias(f"_v_{c}") for c in cols])).alias("_p"))
    return pick.select(F.col(key).alias(f"{prefix}key"), *[F.col(f"_p._v_{c}").alias(f"{prefix}{c}") for c in cols])


# ---------------------------------------------------------------- target-kind


def extract_target_kind(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Accounts of a source with the target's own schema: users, personal data, service, balance.

    The deposit is the company's when the user's company exists, else the
    user's own; the credit is the company's only when company_id is not 0 and
    the user's own credit is 0.
    """
    users, bills, companies = tables["users"], tables["bills"], tables["companies"]
    pi, service = (one_row_per_key(tables[name], "uid", None) for name in ("users_pi", "dv_main"))
    own = bills.select(F.col("id").alias("_ub_id"), F.col("deposit").alias("_user_deposit"))
    comp = companies.select(F.col("id").alias("_c_id"), F.col("bill_id").alias("_cb"), F.col("credit").alias("_c_credit"))
    comp_bill = bills.select(F.col("id").alias("_cb_id"), F.col("deposit").alias("_company_deposit"))
    u = users.join(own, users["bill_id"] == own["_ub_id"], "left")
    u = u.join(comp, u["company_id"] == comp["_c_id"], "left").join(comp_bill, F.col("_cb") == comp_bill["_cb_id"], "left")
    u = u.join(pi.withColumnRenamed("uid", "_pi_uid").withColumnRenamed("comments", "_pi_comments"), F.col("uid") == F.col("_pi_uid"), "left")
    u = u.join(service.withColumnRenamed("uid", "_s_uid"), F.col("uid") == F.col("_s_uid"), "left")
    deposit = F.when(F.col("_c_id").isNotNull(), F.col("_company_deposit")).otherwise(F.col("_user_deposit"))
    credit = F.when((F.col("company_id") != 0) & (F.col("credit") == 0), F.col("_c_credit")).otherwise(F.col("credit"))
    fields = {
        "LOGIN": "id",
        "PASSWORD": "password",
        "1.ACTIVATE": "activate",
        "1.EXPIRE": "expire",
        "1.COMPANY_ID": "company_id",
        "1.GID": "gid",
        "1.REDUCTION": "reduction",
        "1.REGISTRATION": "registration",
        "1.DISABLE": "disable",
        "1.CREDIT": lambda: credit,
        "3.FIO": "fio",
        "3.PHONE": "phone",
        "3.EMAIL": "email",
        "3.COUNTRY_ID": "country_id",
        "3.ADDRESS_STREET": "address_street",
        "3.ADDRESS_BUILD": "address_build",
        "3.ADDRESS_FLAT": "address_flat",
        "3.ZIP": "zip",
        "3.CITY": "city",
        "3.COMMENTS": "_pi_comments",
        "3.CONTRACT_ID": "contract_id",
        "3.CONTRACT_DATE": "contract_date",
        "3.CONTRACT_SUFIX": "contract_sufix",
        "3.PASPORT_NUM": "pasport_num",
        "3.PASPORT_DATE": "pasport_date",
        "3.PASPORT_GRANT": "pasport_grant",
        "4.CID": "CID",
        "4.IP": lambda: int_to_ip("ip"),
        "4.TP_ID": "tp_id",
        "4.FILTER_ID": "filter_id",
        "5.SUM": lambda: deposit,
        "5.DESCRIBE": Const(MIGRATION_NOTE),
        "_order": "uid",
    }
    return key_records(map_fields(u, fields), "_order").drop("_order")


# ---------------------------------------------------------------- ExpertBilling


def extract_ebs(tables: Mapping[str, DataFrame], as_of, excluded_tariff: int | None = None) -> DataFrame:
    """Undeleted accounts with status 1 or 4 that once had an existing tariff (other than ``excluded_tariff``).

    Adds the current tariff (latest assignment before ``as_of`` whose tariff
    exists), the next one (earliest after it), the sub-account credentials and
    the first hardware record.
    """
    from billshift.operators.tariffs import as_of_literal

    acc, hist, tariffs = tables["account"], tables["accounttarif"], tables["tariff"]
    t = as_of_literal(as_of)
    names = tariffs.select(F.col("id").alias("tarif_id"), F.col("name").alias("_tname"))
    past = hist.filter(F.col("datetime") < t).join(names, "tarif_id", "inner")
    eligible = (past if excluded_tariff is None else past.filter(F.col("tarif_id") != excluded_tariff)).select(F.col("account_id").alias("_eid")).distinct()
    accounts = acc.filter(F.col("deleted").isNull() & F.col("status").isin(1, 4)).join(eligible, F.col("id") == F.col("_eid"), "left_semi")
    current = past.groupBy("account_id").agg(F.max(F.struct("datetime", "tarif_id", "_tname")).alias("_cur"))
    future = hist.filter(F.col("datetime") > t).join(names, "tarif_id", "left")
    upcoming = future.groupBy("account_id").agg(F.min(F.struct("datetime", "tarif_id", "_tname")).alias("_next"))
    sub = _first_per(tables["subaccount"], "account_id", ["id"], ["password", "vpn_ip_address"], "_sub_")
    hw_links = tables["accounthardware"].join(
        tables["hardware"].select(F.col("id").alias("hardware_id"), "model_id", F.col("name").alias("hw_name"), "sn"), "hardware_id", "left"
    )
    hw = _first_per(hw_links.withColumnRenamed("comment", "hw_comment"), "account_id", ["id"], ["datetime", "model_id", "hw_name", "sn", "hw_comment", "returned"], "_hw_")

    u = accounts.join(current.withColumnRenamed("account_id", "_ca"), accounts["id"] == F.col("_ca"), "left")
    u = u.join(upcoming.withColumnRenamed("account_id", "_na"), u["id"] == F.col("_na"), "left")
    u = u.join(sub, u["id"] == sub["_sub_key"], "left").join(hw, u["id"] == hw["_hw_key"], "left")
    fields = {
        "LOGIN": "username",
        "PASSWORD": "password",
        "1.CREDIT": "credit",
        "1.GID": "account_group_id",
        "1.DELETED": "deleted",
        "1.REGISTRATION": "created",
        "1.DISABLE": "status",
        "3.ADDRESS_STREET": "street",
        "3.ADDRESS_BUILD": "house",
        "3.ADDRESS_FLAT": "room",
        "3.DISTRICT": "region",
        "3.CITY": "city",
        "3.ZIP": "postcode",
        "3._ADDRESS_HOUSE_BULK": "house_bulk",
        "3.FLOOR": "row",
        "3.ENTRANCE": "entrance",
        "3.COMMENTS": "comment",
        "3.CONTRACT_ID": "contract",
        "3.EMAIL": "email",
        "3.FIO": "fullname",
        "3.PHONE": "phone_m",
        "3.PASPORT_NUM": "passport",
        "3.PASPORT_DATE": "passport_date",
        "3.PASPORT_GRANT": "passport_given",
        "3.TAX_NUMBER": "private_passport_number",
        "3._PASPORT_REG": "passportdislocate",
        "3._HARDWARE_DATE": "_hw_datetime",
        "3._HARDWARE_MODEL_ID": "_hw_model_id",
        "3._HARDWARE_NAME": "_hw_hw_name",
        "3._HARDWARE_SN": "_hw_sn",
        "3._HARDWARE_COMMENT": "_hw_hw_comment",
        "3._HARDWARE_RETURNED": "_hw_returned",
        "4.VLAN": "vlan",
        "4.PASSWORD": "_sub_password",
        "4.IP": "_sub_vpn_ip_address",
        "4.TP_NUM": lambda: F.col("_cur.tarif_id"),
        "4.TP_NAME": lambda: F.col("_cur._tname"),
        "4.CHANGE_TP_NAME": lambda: F.col("_next._tname"),
        "4.CHANGE_TP_DATE": lambda: F.col("_next.datetime"),
        "5.SUM": "ballance",
        "_order": "id",
    }
    return key_records(map_fields(u, fields), "_order").drop("_order")


# ---------------------------------------------------------------- UTM5

UTM5_ZERO_DATE = "0000-00-00"


def _period_date(c: str, zero_is_missing: bool = True) -> object:
    """Billing-period date: NULL gives the zero date; so does 0 on MySQL, where it means 'unset'."""
    if zero_is_missing:
        return lambda: F.coalesce(F.when(F.col(c) != 0, epoch_to_iso_date(c)), F.lit(UTM5_ZERO_DATE))
    return lambda: F.coalesce(epoch_to_iso_date(c), F.lit(UTM5_ZERO_DATE))


def extract_utm5(tables: Mapping[str, DataFrame], postgres: bool = False, country_id: int = 804) -> DataFrame:
    """UTM5 users with accounts, group, live tariff link, billing period, IP/MAC and house.

    The MySQL variant keeps only undeleted accounts and takes the block flag
    from the account, where any kind of block counts as 1; the PostgreSQL variant keeps deleted accounts, takes the
    flag from the user, and has no IP or house joins.
    """
    users, links, accounts = tables["users"], tables["users_accounts"], tables["accounts"]
    acc = accounts if postgres else accounts.filter(F.col("is_deleted") == 0)
    acc = acc.select(F.col("id").alias("_acc_id"), "balance", "credit", F.col("is_blocked").alias("_acc_blocked"))
    link = links.select(F.col("uid").alias("_l_uid"), F.col("account_id").alias("_l_acc"), F.col("comments").alias("_acc_comments"))
    link = link.join(acc, link["_l_acc"] == acc["_acc_id"], "inner")
    one_link = _first_per(link, "_l_uid", ["_l_acc"], ["_l_acc", "balance", "credit", "_acc_blocked", "_acc_comments"], "_a_")
    u = users.join(one_link, users["id"] == one_link["_a_key"], "inner")

    groups = tables["users_groups_link"].join(tables["groups"].select(F.col("id").alias("group_id"), "group_name"), "group_id", "left")
    grp = _first_per(groups, "user_id", ["group_id"], ["group_id", "group_name"], "_g_")
    tl = tables["account_tariff_link"].filter(F.col("is_deleted") == 0)
    tariffs = tables["tariffs"].filter(F.col("is_deleted") == 0).select(F.col("id").alias("tariff_id"), F.col("name").alias("_tname"))
    tl = tl.join(tariffs, "tariff_id", "left").join(
        tables["discount_periods"].select(F.col("id").alias("discount_period_id"), "start_date", "end_date"), "discount_period_id", "left"
    )
    tar = _first_per(tl, "account_id", ["tariff_id"], ["tariff_id", "_tname", "start_date", "end_date"], "_t_")
    u = u.join(grp, u["id"] == grp["_g_key"], "left").join(tar, u["_a__l_acc"] == tar["_t_key"], "left")

    fields = {
        "LOGIN": "login",
        "PASSWORD": "password",
        "1.ACTIVATE": _period_date("_t_start_date", zero_is_missing=not postgres),
        "1.EXPIRE": _period_date("_t_end_date", zero_is_missing=not postgres),
        "1.CREDIT": "_a_credit",
        "1.GID": lambda: F.coalesce(F.col("_g_group_id"), F.lit(0)),
        "1.REGISTRATION": lambda: epoch_to_iso_date("create_date"),
        "1.DISABLE": lambda: F.coalesce(F.col("is_blocked"), F.lit(0)) if postgres else F.when(F.col("_a__acc_blocked") != 0, 1).otherwise(0),
        "3.ADDRESS_FLAT": "flat_number",
        "3.COMMENTS": "_a__acc_comments",
        "3.EMAIL": "email",
        "3.FIO": "full_name",
        "3.PASPORT_GRANT": "passport",
        "3.PHONE": "home_telephone",
        "3.COUNTRY_ID": Const(country_id),
        "3._work_telephone": "work_telephone",
        "3._mobile": "mobile_telephone",
        "3._tariff_name": "_t__tname",
        "3._group_name": "_g_group_name",
        "4.TP_ID": lambda: F.coalesce(F.col("_t_tariff_id"), F.lit(0)),
        "5.SUM": "_a_balance",
        "_order": "id",
    }
    if postgres:
        fields["3.ADDRESS_STREET"] = "actual_address"
        fields["3.ADDRESS_BUILD"] = "house_id"
    else:
        svc = tables["service_links"].filter(F.col("is_deleted") == 0).select(F.col("id").alias("_sl_id"), F.col("user_id").alias("_sl_user"))
        ipl = tables["iptraffic_service_links"].filter(F.col("is_deleted") == 0).select(F.col("id").alias("_isl_id"), "ip_group_id")
        ipg = tables["ip_groups"].filter(F.col("is_deleted") == 0).select(F.col("ip_group_id").alias("_ipg"), "ip", "mac")
        ips = svc.join(ipl, svc["_sl_id"] == ipl["_isl_id"], "inner").join(ipg, F.col("ip_group_id") == F.col("_ipg"), "inner")
        one_ip = _first_per(ips, "_sl_user", ["_sl_id", "ip_group_id"], ["ip", "mac"], "_ip_")
        houses = tables["houses"].select(
            F.col("id").alias("_h_id"), F.col("street").alias("_h_street"), F.col("number").alias("_h_number"), "post_code", F.col("city").alias("_h_city"), "building"
        )
        u = u.join(one_ip, u["id"] == one_ip["_ip_key"], "left").join(houses, u["house_id"] == houses["_h_id"], "left")
        fields.update(
            {
                "3.ADDRESS_STREET": "_h_street",
                "3.ADDRESS_BUILD": "_h_number",
                "3.ZIP": "post_code",
                "3.CITY": "_h_city",
                "3._entrance": "building",
                "3._icq_number": "icq_number",
                "3._web_page": "web_page",
                "3._old_id": "id",
                "4.CID": "_ip_mac",
                "4.IP": lambda: int_to_ip("_ip_ip"),
            }
        )
    return key_records(map_fields(u, fields), "_order").drop("_order")


# ---------------------------------------------------------------- MikBill

MIKBILL_STATE_TABLES = {"active": "users", "blocked": "usersblok", "deleted": "usersdel", "frozen": "usersfreeze"}


#: The lookup tables of a merged MikBill export and their columns.
MIKBILL_LOOKUPS = {
    "packets": ("gid", "packet", "fixed_cost", "do_fixed_credit_summa"),
    "inetspeedlist": ("username", "user_speed_in"),
    "usersadress": ("user", "lane", "house", "porches", "floors"),
    "lanes_houses": ("houseid", "neighborhoodid", "house"),
    "lanes_neighborhoods": ("neighborhoodid", "neighborhoodname"),
}


def mikbill_tables(users: DataFrame, lookups: DataFrame) -> dict[str, DataFrame]:
    """The tables :func:`extract_mikbill` reads, from an export that keeps users of all states in one table and all lookups in another."""
    tables = {name: users.filter(F.col("state_table") == name) for name in MIKBILL_STATE_TABLES.values()}
    return tables | {name: lookups.filter(F.col("source_table") == name).select(*columns) for name, columns in MIKBILL_LOOKUPS.items()}


def extract_mikbill(tables: Mapping[str, DataFrame], states: Sequence[str] = ("active",)) -> DataFrame:
    """MikBill users of the chosen states with tariff, speed, district and address.

    Status comes from the table of origin: blocked gives 1.DISABLE 4, frozen 3,
    deleted sets 1.DELETED. The public IP is used when ``real_ip = 1``.
    """
    parts = []
    for state in states:
        t = tables[MIKBILL_STATE_TABLES[state]]
        parts.append(t.withColumn("_state", F.lit(state)))
    users = parts[0]
    for p in parts[1:]:
        users = users.unionByName(p, allowMissingColumns=True)
    packets = tables["packets"].select(
        F.col("gid").alias("_pk_gid"), "packet", F.col("fixed_cost").alias("_pk_cost"), "do_fixed_credit_summa"
    )
    speeds = tables["inetspeedlist"].groupBy(F.col("username").alias("_sp_user")).agg(F.max("user_speed_in").alias("_speed"))
    houses = tables["lanes_houses"].join(tables["lanes_neighborhoods"], "neighborhoodid", "left").select(
        F.col("houseid").alias("_hh"), F.col("house").alias("_house"), "neighborhoodname"
    )
    addr = _first_per(tables["usersadress"], "user", ["user"], ["lane", "house", "porches", "floors"], "_ad_")
    u = users.join(packets, users["gid"] == packets["_pk_gid"], "left")
    u = u.join(speeds, u["user"] == speeds["_sp_user"], "left").join(houses, u["houseid"] == houses["_hh"], "left")
    u = u.join(addr, u["user"] == addr["_ad_key"], "left")
    disable = F.when(F.col("_state") == "blocked", 4).when(F.col("_state") == "frozen", 3).otherwise(0)
    fields = {
        "LOGIN": "user",
        "PASSWORD": "password",
        "1.EXPIRE": "expired",
        "1.CREDIT": "credit",
        "1.REGISTRATION": "add_date",
        "1.REDUCTION": "fixed_cost",
        "1.DELETED": lambda: F.when(F.col("_state") == "deleted", 1).otherwise(0),
        "1.DISABLE": lambda: disable,
        "4.DISABLE": lambda: disable,
        "3.ADDRESS_FLAT": "app",
        "3.ADDRESS_STREET": lambda: F.coalesce(F.nullif(F.col("_ad_lane"), F.lit("")), F.col("address")),
        "3.ADDRESS_BUILD": lambda: F.coalesce(F.nullif(F.col("_ad_house"), F.lit("")), F.col("_house")),
        "3.ENTRANCE": "_ad_porches",
        "3.FLOOR": "_ad_floors",
        "3._DISTRICT": "neighborhoodname",
        "3.COMMENTS": "prim",
        "3.CONTRACT_ID": "numdogovor",
        "3.EMAIL": "email",
        "3.FIO": "fio",
        "3.PASPORT_GRANT": "passportserie",
        "3.PHONE": "phone",
        "3._CEL_PHONE": "sms_tel",
        "3._MOB_TEL": "mob_tel",
        "4.IP": lambda: F.when(F.col("real_ip") == 1, F.col("framed_ip")).otherwise(F.col("local_ip")),
        "4.NETMASK": "framed_mask",
        "4.CID": "local_mac",
        "4.TP_NUM": "gid",
        "4.TP_NAME": "packet",
        "4.MONTH_FEE": "_pk_cost",
        "4.USER_CREDIT_LIMIT": "do_fixed_credit_summa",
        "4.SPEED": lambda: F.when(F.col("_speed") > 0, F.col("_speed") / F.lit(1024)),
        "5.SUM": "deposit",
        "_order": "uid",
    }
    return key_records(map_fields(u, fields), "_order").drop("_order")


def mikbill_payments(payments: DataFrame, types: DataFrame, users: DataFrame) -> DataFrame:
    """MikBill payments as (id, mid, cash, type, time) ledger rows for :func:`migrate_payments`."""
    p = payments.join(types, "bughtypeid", "inner").join(users.select("uid", "user"), "uid", "inner")
    return p.select(F.col("plategid").alias("id"), F.col("uid").alias("mid"), F.col("summa").alias("cash"), F.col("bughtypeid").alias("type"), F.unix_timestamp("date").alias("time"))


# ---------------------------------------------------------------- Traffpro


def extract_traffpro(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Traffpro clients with money, tariff, IP and MAC, contacts, address chain and VPN key."""
    c = tables["clients"]
    money = tables["clients_traff_check_money"]
    plans = tables["bus_tarif_plane"].select(F.col("id").alias("_plan_id"), "discount", "speed")
    addr, vpn, contacts = (one_row_per_key(tables[name], "id", None) for name in ("clients_addr", "clients_vpn", "contacts"))
    caddr = tables["contacts_addr"].select(F.col("id").alias("_ca_id"), F.col("street").alias("_ca_street"), "house", "apartment", F.col("comment").alias("_ca_comment"))
    street = tables["street"].select(F.col("id").alias("_st_id"), F.col("name").alias("_street_name"), "city_id")
    city = tables["city"].select(F.col("city").alias("_city_id"), F.col("name").alias("_city_name"))
    u = c.join(money, "id", "left").join(plans, F.col("traff_tarif") == F.col("_plan_id"), "left")
    u = u.join(addr, "id", "left").join(vpn, "id", "left").join(contacts, "id", "left")
    u = u.join(caddr, F.col("addr_registration") == F.col("_ca_id"), "left").join(street, F.col("_ca_street") == F.col("_st_id"), "left")
    u = u.join(city, F.col("city_id") == F.col("_city_id"), "left")
    fields = {
        "LOGIN": "login",
        "PASSWORD": "key",
        "1.ACTIVATE": "date",
        "1.GID": "id_groups",
        "1.REDUCTION": "discount",
        "3.ADDRESS_STREET": "_street_name",
        "3.ADDRESS_BUILD": "house",
        "3.ADDRESS_FLAT": "apartment",
        "3.CITY": "_city_name",
        "3.COMMENTS": "_ca_comment",
        "3.CONTRACT_ID": "num_contract",
        "3.EMAIL": "email",
        "3.FIO": "surname",
        "3.PHONE": "phone_mob",
        "3.PASPORT_NUM": "passport_namber",
        "3.PASPORT_DATE": "passport_date",
        "3.PASPORT_GRANT": "passport_create",
        "4.CID": "addr_eth",
        "4.IP": "addr_ip",
        "4.SPEED": "speed",
        "4.TP_ID": "traff_tarif",
        "5.SUM": "traff_money_add",
        "_order": "id",
    }
    return key_records(map_fields(u, fields), "_order").drop("_order")


# ---------------------------------------------------------------- LMS


def extract_lms(tables: Mapping[str, DataFrame]) -> DataFrame:
    """LMS customers keyed by id, with tariff, group and ledger balance (0.00 without ledger rows)."""
    customers = tables["customers"]
    tariff = _first_per(tables["assignments"], "customerid", ["id"], ["tariffid"], "_t_")
    group = _first_per(tables["customerassignments"], "customerid", ["id"], ["customergroupid"], "_g_")
    sums = ledger_sums(tables["cash"].select(F.col("id"), F.col("customerid").alias("mid"), F.col("value").alias("cash")))
    u = customers.join(tariff, customers["id"] == tariff["_t_key"], "left").join(group, customers["id"] == group["_g_key"], "left")
    u = u.join(sums, u["id"] == sums["mid"], "left")
    fields = {
        "LOGIN": "id",
        "PASSWORD": "pin",
        "1.GID": "_g_customergroupid",
        "1.REGISTRATION": lambda: epoch_to_iso_date("creationdate"),
        "1.DISABLE": "deleted",
        "3.ADDRESS_STREET": "address",
        "3.COMMENTS": "message",
        "3.EMAIL": "email",
        "3.FIO": "lastname",
        "3.PHONE": "phone1",
        "3.ZIP": "zip",
        "3.CITY": "city",
        "4.TP_ID": "_t_tariffid",
        "5.SUM": lambda: F.coalesce(F.col("ledger"), F.lit(0)).cast("decimal(20,2)"),
        "_order": "id",
    }
    return key_records(map_fields(u, fields), "_order").drop("_order")


def lms_nodes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """LMS network nodes as (owner, dotted IP, MAC)."""
    return tables["nodes"].select(F.col("ownerid").alias("owner"), int_to_ip("ipaddr").alias("ip"), "mac")


def lms_node_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The node list as tab-separated lines (owner, IP, MAC)."""
    n = lms_nodes(tables)
    return n.select(F.concat_ws("\t", F.col("owner").cast("string"), F.coalesce("ip", F.lit("")), F.coalesce("mac", F.lit(""))).alias("line"), "owner")

