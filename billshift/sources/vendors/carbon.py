"""Carbon Billing 4 and 5: attribute tables, legacy encodings and fixed-point money."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.dates import legacy_date, utc_date
from billshift.functions.encoding import cp1251_to_text
from billshift.functions.money import scale_fixed_point
from billshift.functions.net import int_to_ip
from billshift.functions.text import NUL, blank_to_null, truthy
from billshift.operators.accounts import fill_password
from billshift.operators.attributes import pivot_attributes
from billshift.sources.vendors.fieldmap import key_records, map_fields

# Carbon 4 attribute ids.
CARBON4_ATTRIBUTES = {1: "3.PHONE", 13: "3.PASPORT_NUM", 16: "3.PASPORT_GRANT", 17: "3.PASPORT_DATE"}
# Carbon 5 attribute ids; 14 and 13 together make the passport number.
CARBON5_ATTRIBUTES = {14: "_pasport_series", 13: "_pasport_number", 16: "3.PASPORT_GRANT", 17: "3.PASPORT_DATE"}
DEFAULT_CARBON_PASSWORD = "xxxx"
ACTIVATION_LEAD_DAYS = 30


def _valid_login(c, nul_led: bool):
    ok = truthy(c) & ~c.rlike("[0-9]+-[0-9]+")
    if nul_led:
        ok = ok & ~c.startswith(NUL)
    return ok


def _blank_cleaned(df: DataFrame, nul_led: bool = False) -> DataFrame:
    """Null field values that carry no letter, digit or underscore (and, optionally, NUL-led ones)."""
    cols = {}
    for c in df.columns:
        if c in ("login", "password", "_order", "record_key"):
            continue
        v = F.col(f"`{c}`")
        cleaned = blank_to_null(v) if nul_led else F.when(v.rlike("[0-9A-Za-z_А-я]"), v)
        cols[c] = cleaned
    return df.withColumns(cols)


def extract_carbon4(tables: Mapping[str, DataFrame], default_password: str = DEFAULT_CARBON_PASSWORD) -> DataFrame:
    """Carbon 4 users with home address and four attributes.

    The enabled flag is inverted into 1.DISABLE; name, passport issuer and
    password are Windows-1251 bytes; logins that are falsy or hold
    digits-dash-digits are dropped; junk values are nulled.
    """
    users, homes = tables["USERS"], tables["HOMES"]
    attrs = tables["ATTRIBUTE_VALUES"].select(
        F.col("USER_ID").alias("parent_id"), F.col("ATTRIBUTE_ID").alias("dopfield_id"), F.lit(0).alias("line_id"), cp1251_to_text("ATTRIBUTE_VALUE").alias("field_value")
    )
    wide = pivot_attributes(attrs, CARBON4_ATTRIBUTES)
    h = homes.select(F.col("ID").alias("_home"), F.col("CITY").alias("_city"), F.col("STREET").alias("_street"), "S_NUMBER")
    u = users.join(h, users["HOME_ID"] == h["_home"], "left").join(wide, users["ID"] == wide["parent_id"], "left")
    password = cp1251_to_text("PSW")
    fields = {
        "LOGIN": "LOGIN",
        "PASSWORD": lambda: fill_password(password, default_password, all_nul=True),
        "1.ACTIVATE": "ACTIVATE_DATE",
        "1.GID": "PARID",
        "1.DISABLE": lambda: F.when(F.col("ENABLED") == 0, 1).otherwise(0),
        "3.CITY": "_city",
        "3.ADDRESS_STREET": "_street",
        "3.ADDRESS_BUILD": "S_NUMBER",
        "3.ADDRESS_FLAT": "A_HOME_NUMBER",
        "3.EMAIL": "EMAIL",
        "3.FIO": lambda: cp1251_to_text("IDENTIFY"),
        "3.PHONE": "`3.PHONE`",
        "3.PASPORT_NUM": "`3.PASPORT_NUM`",
        "3.PASPORT_GRANT": "`3.PASPORT_GRANT`",
        "3.PASPORT_DATE": lambda: legacy_date(F.col("`3.PASPORT_DATE`")),
        "4.CID": "MAC",
        "4.IP": lambda: int_to_ip("IP"),
        "4.SPEED": "LIMIT",
        "4.TP_ID": "TARIFF_NO",
        "5.SUM": "OSTATOK",
        "_order": "ID",
    }
    mapped = map_fields(u, fields).filter(_valid_login(F.col("login"), nul_led=False))
    return key_records(_blank_cleaned(mapped), "_order").drop("_order")


def extract_carbon5(tables: Mapping[str, DataFrame], as_of, default_password: str = DEFAULT_CARBON_PASSWORD) -> DataFrame:
    """Carbon 5 subscribers: internet and IPTV credentials, fixed-point balance, passport,
    activation date (earliest future charge minus 30 days) and one stand-alone service.
    """
    from billshift.operators.tariffs import as_of_literal

    abon, users = tables["ABONENTS"], tables["USERS"]
    homes, accounts = tables["HOMES"], tables["ADMIN_ACCOUNTS"]
    # First user with an IP gives the internet credentials; first without gives IPTV ones.
    with_ip = users.filter(F.col("IP").isNotNull() & (F.col("IP") != 0))
    inet = with_ip.groupBy("ABONENT_ID").agg(F.min(F.struct("LOGIN", "GEN_PWD", "IP", "PULL_ID")).alias("_inet"))
    no_ip = users.filter(F.col("IP").isNull() | (F.col("IP") == 0))
    tv = no_ip.groupBy(F.col("ABONENT_ID").alias("_tv_ab")).agg(F.min(F.struct("LOGIN", "GEN_PWD")).alias("_tv"))
    pools = tables["IP_PULL"].select(F.col("PULL_ID").alias("_pool_id"), F.col("NAME").alias("_pool_name"))

    links = tables["USERS_USLUGA"]
    charges = links.filter(F.col("NEXT_DATE") > as_of_literal(as_of)).groupBy(F.col("ABONENT_ID").alias("_ch_ab")).agg(F.min("NEXT_DATE").alias("_next_charge"))
    service = standalone_service(links, tables["USLUGA"], tables["TARIF_USERS_USLUGA"], tables["TARIF"])

    attrs = tables["ATTRIBUTE_VALUES"].select(
        F.col("ABONENT_ID").alias("parent_id"), F.col("ATTRIBUTE_ID").alias("dopfield_id"), F.lit(0).alias("line_id"), F.col("ATTRIBUTE_VALUE").alias("field_value")
    )
    wide = pivot_attributes(attrs, CARBON5_ATTRIBUTES)
    loyalty = tables["LOYALTYS"].select(F.col("ID").alias("_loy"), F.col("NAME").alias("_loy_name"))
    h = homes.select(F.col("ID").alias("_home"), "COUNTRY", "REGION", F.col("CITY").alias("_city"), F.col("STREET").alias("_street"), "S_NUMBER")
    acc = accounts.select(F.col("ID").alias("_acc"), (F.col("OSTATOK") + F.col("DEBIT") - F.col("CREDIT")).alias("_raw_sum"))

    u = abon.join(inet, abon["ID"] == inet["ABONENT_ID"], "left").join(tv, abon["ID"] == F.col("_tv_ab"), "left")
    u = u.join(pools, F.col("_inet.PULL_ID") == F.col("_pool_id"), "left").join(charges, u["ID"] == F.col("_ch_ab"), "left")
    u = u.join(service, u["ID"] == service["_svc_ab"], "left").join(wide, u["ID"] == wide["parent_id"], "left")
    u = u.join(loyalty, u["LOYALTY_ID"] == F.col("_loy"), "left").join(h, u["HOME_ID"] == F.col("_home"), "left")
    u = u.join(acc, u["ACCOUNT_ID"] == F.col("_acc"), "left")
    u = u.join(tables["TARIF"].select(F.col("ID").alias("_tarif")), u["TARIF_ID"] == F.col("_tarif"), "left")
    login = F.col("_inet.LOGIN")
    password = fill_password(F.col("_inet.GEN_PWD"), default_password, all_nul=True)
    fields = {
        "LOGIN": lambda: login,
        "PASSWORD": lambda: password,
        "1.ACTIVATE": lambda: utc_date("_next_charge", -ACTIVATION_LEAD_DAYS),
        "1.REDUCTION": "_loy_name",
        "3.CONTRACT_ID": "CONTRACT_NUMBER",
        "3.CONTRACT_DATE": lambda: utc_date("CREATE_DATE"),
        "3.FIO": "NAME",
        "3._COUNTRY": "COUNTRY",
        "3._REGION": "REGION",
        "3.CITY": "_city",
        "3.ADDRESS_STREET": "_street",
        "3.ADDRESS_BUILD": "S_NUMBER",
        "3.PHONE": "SMS",
        "3.EMAIL": "EMAIL",
        "3.PASPORT_NUM": lambda: F.concat("_pasport_series", "_pasport_number"),
        "3.PASPORT_GRANT": "`3.PASPORT_GRANT`",
        "3.PASPORT_DATE": lambda: legacy_date(F.col("`3.PASPORT_DATE`")),
        "4.LOGIN": lambda: login,
        "4.PASSWORD": lambda: password,
        "4.TP_NUM": "_tarif",
        "4.IP": lambda: int_to_ip(F.col("_inet.IP")),
        "4.IP_POOL": "_pool_name",
        "5.SUM": lambda: scale_fixed_point("_raw_sum"),
        "11.IPTV_LOGIN": lambda: F.col("_tv.LOGIN"),
        "11.IPTV_PASSWORD": lambda: F.col("_tv.GEN_PWD"),
        "12.TP_ID": "_svc_id",
        "12.TP_NAME": "_svc_name",
        "12.TP_SUM": "_svc_sum",
        "_order": "ID",
    }
    mapped = map_fields(u, fields).filter(_valid_login(F.col("login"), nul_led=True))
    return key_records(_blank_cleaned(mapped, nul_led=True), "_order").drop("_order")


def standalone_service(links: DataFrame, services: DataFrame, bundles: DataFrame, tariffs: DataFrame) -> DataFrame:
    """(_svc_ab, _svc_id, _svc_name, _svc_sum): one enabled, undeleted service per subscriber that
    belongs to no existing tariff; the lowest service id wins. Prices are fixed-point."""
    live = links.filter((F.col("ENABLED") == 1) & (F.col("DELETED") == 0))
    bundled = bundles.join(tariffs.select(F.col("ID").alias("TARIF_ID")), "TARIF_ID", "left_semi").select("USLUGA_ID").distinct()
    alone = live.join(bundled, "USLUGA_ID", "left_anti")
    alone = alone.join(services.select(F.col("ID").alias("USLUGA_ID"), "NAME", "SUMMA"), "USLUGA_ID", "inner")
    pick = alone.groupBy("ABONENT_ID").agg(F.min(F.struct("USLUGA_ID", "NAME", "SUMMA")).alias("_s"))
    return pick.select(
        F.col("ABONENT_ID").alias("_svc_ab"),
        F.col("_s.USLUGA_ID").alias("_svc_id"),
        F.col("_s.NAME").alias("_svc_name"),
        scale_fixed_point(F.col("_s.SUMMA")).alias("_svc_sum"),
    )
