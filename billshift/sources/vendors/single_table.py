"""Sources whose subscribers sit in one table: a field map each, sometimes one lookup.

UTM4, FreeNIBS, Mabill, Unisys, Stargazer (and Ubilling), Stargazer on
PostgreSQL, BBilling, EasyHotspot, ODBC and the Lithuanian ``klientai`` table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.dates import epoch_to_iso_date, utc_date
from billshift.operators.address import mailbox_name
from billshift.sources.vendors.fieldmap import Const, key_records, map_fields

UTM4_FIELDS = {
    "LOGIN": "login",
    "PASSWORD": "password",
    "1.CREDIT": "credit",
    "1.REGISTRATION": lambda: epoch_to_iso_date("reg_date"),
    "1.DISABLE": "block",
    "3.ADDRESS_STREET": "actual_address",
    "3.EMAIL": "email",
    "3.FIO": "full_name",
    "4.IP": "ip",
    "4.TP_ID": "tariff",
    "5.SUM": "bill",
}

FREENIBS_FIELDS = {
    "LOGIN": "user",
    "PASSWORD": "password",
    "1.EXPIRE": "expired",
    "1.CREDIT": "credit",
    "1.REGISTRATION": "add_date",
    "1.DISABLE": "blocked",
    "3.ADDRESS_STREET": "address",
    "3.FIO": "fio",
    "3.PHONE": "phone",
    "4.IP": "framed_ip",
    "4.SIMULTANEONSLY": "simultaneous_use",
    "4.TP_ID": "gid",
    "4.CALLBACK": "allow_callback",
    "5.SUM": "deposit",
}

UNISYS_FIELDS = {
    "LOGIN": "name",
    "PASSWORD": Const("-"),
    "1.ACTIVATE": lambda: utc_date("allowsince"),
    "1.REGISTRATION": "since",
    "3.ADDRESS_STREET": "address",
    "3.COMMENTS": "rem",
    "3.EMAIL": "email",
    "3.FIO": "fullname",
    "3.PHONE": "phone",
    "5.SUM": "balance",
}

STARGAZER_FIELDS = {
    "LOGIN": "login",
    "PASSWORD": "Password",
    "1.CREDIT": "Credit",
    "1.GID": "StgGroup",
    "3.ADDRESS_STREET": "Address",
    "3.COMMENTS": "Note",
    "3.EMAIL": "Email",
    "3.FIO": "RealName",
    "3.PHONE": "Phone",
    "4.IP": "IP",
    "4.TP_ID": "Tariff",
    "5.SUM": "Cash",
}

STARGAZER_PG_FIELDS = {
    "LOGIN": "name",
    "PASSWORD": "passwd",
    "1.CREDIT": "credit",
    "3.ADDRESS_STREET": "address",
    "3.COMMENTS": "note",
    "3.FIO": "real_name",
    "3.PHONE": "phone",
    "4.TP_ID": "fk_tariff",
    "4.IP": "ip",
    "5.SUM": "cash",
}

BBILLING_FIELDS = {
    "LOGIN": "CardNumber",
    "PASSWORD": "PIN",
    "3._serialnumber": "SerialNumber",
    "3._tariffplanname": "TariffPlanName",
    "3._subscribername": "SubscriberName",
    "4.TP_ID": "TariffPlanNameID",
    "5.SUM": "Saldo",
}

ODBC_FIELDS = {
    "LOGIN": "user__login",
    "PASSWORD": "user__pass",
    "1.CREDIT_DATE": "user__createdt",
    "1.GID": "group__id",
    "1.DELETED": "user__deletedt",
    "4.DISABLE": "user_state__id",
    "4.IP": "user__framed_ip_address",
    "4.TP_ID": "tariff__id",
}

KLIENTAI_FIELDS = {
    "LOGIN": lambda: F.coalesce(F.nullif(F.col("s_login"), F.lit("")), F.col("kodas").cast("string")),
    "PASSWORD": "s_password",
    "1.REGISTRATION": "timestamp",
    "1.UID": "kodas",
    "1.CREDIT": "asmeninis_kreditas",
    "3.CONTRACT_ID": "sutartis",
    "3.FIO": lambda: F.concat_ws(" ", F.nullif(F.col("vardas"), F.lit("")), F.nullif(F.col("pavarde"), F.lit(""))),
    "3.CITY": "miestas",
    "3.ADDRESS_STREET": "gatve",
    "3.ADDRESS_BUILD": "namas",
    "3.ADDRESS_FLAT": "butas",
    "3.EMAIL": "email",
    "3.BRANCH_OFFICE": "filialas",
    "3._TAX_CODE": "pvm_kodas",
    "4.TP_ID": "planas",
    "4.TP_NUM": "planas_id",
    "4.STATUS": "kreipinys",
}


def _keyed(df: DataFrame, order: str | None = None) -> DataFrame:
    """Accounts with a record key; repeated logins stay as login__n in ``order``."""
    out = key_records(df, order)
    return out.drop(order) if order else out


def extract_utm4(tables: Mapping[str, DataFrame]) -> DataFrame:
    """UTM4-style single users table; registration is stored as epoch seconds."""
    users = tables["users"]
    return _keyed(map_fields(users, {**UTM4_FIELDS, "_order": "id"}), "_order")


def extract_freenibs(tables: Mapping[str, DataFrame], mabill: bool = False, email_domain: int = 1) -> DataFrame:
    """FreeNIBS-style users table; Mabill adds speed and the mailbox, whose password is also the account's for crypt method 1."""
    users = tables["users"]
    fields = dict(FREENIBS_FIELDS)
    if mabill:
        fields["4.SPEED"] = "speed"
        fields["6.USERNAME"] = lambda: mailbox_name(F.col("email"))
        fields["6.DOMAINS_SEL"] = Const(email_domain)
        fields["PASSWORD"] = lambda: F.when(F.col("crypt_method") == 1, F.col("email_pass")).otherwise(F.col("password"))
        fields["6.PASSWORD"] = "email_pass"
    return _keyed(map_fields(users, {**fields, "_order": "uid"}), "_order")


def extract_unisys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unisys-style users table; every password is '-'."""
    users = tables["users"]
    return _keyed(map_fields(users, {**UNISYS_FIELDS, "_order": "id"}), "_order")


def extract_stargazer(tables: Mapping[str, DataFrame], ubilling: bool = False) -> DataFrame:
    """Stargazer ``tb_users``, or Ubilling's ``users`` table with the same columns."""
    users = tables["users" if ubilling else "tb_users"]
    return _keyed(map_fields(users, STARGAZER_FIELDS))


def extract_stargazer_pg(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stargazer on PostgreSQL: users with one allowed IP (the lowest when there are several)."""
    users, allowed = tables["tb_users"], tables["tb_allowed_ip"]
    one_ip = allowed.groupBy("fk_user").agg(F.min("ip").alias("ip"))
    joined = users.join(one_ip, users["pk_user"] == one_ip["fk_user"], "left")
    return _keyed(map_fields(joined, {**STARGAZER_PG_FIELDS, "_order": "pk_user"}), "_order")


def extract_bbilling(tables: Mapping[str, DataFrame]) -> DataFrame:
    """BBilling prepaid cards as accounts: card number as login, PIN as password."""
    return _keyed(map_fields(tables["data"], BBILLING_FIELDS))


def _name_key(c, loose: bool):
    """Plan names compare exactly, or (``loose``) ignoring case and trailing spaces as the source database does."""
    col = F.col(c)
    return F.lower(F.rtrim(col)) if loose else col


def extract_easyhotspot(tables: Mapping[str, DataFrame], loose_names: bool = False) -> DataFrame:
    """Hotspot vouchers with the plan id looked up by plan name (the lowest id for a repeated name)."""
    vouchers, plans = tables["voucher"], tables["billingplan"]
    # Plans are few; the join is left to the optimizer's size-checked broadcast.
    plan_ids = plans.groupBy(_name_key("name", loose_names).alias("_plan_name")).agg(F.min("id").alias("_plan_id"))
    joined = vouchers.join(plan_ids, _name_key("billingplan", loose_names) == plan_ids["_plan_name"], "left")
    return _keyed(map_fields(joined, {"LOGIN": "username", "PASSWORD": "password", "4.TP_ID": "_plan_id"}))


def extract_odbc(tables: Mapping[str, DataFrame]) -> DataFrame:
    """A users table reached over ODBC, with ``user__*`` columns."""
    return _keyed(map_fields(tables["users"], ODBC_FIELDS))


def extract_klientai(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The Lithuanian ``klientai`` table, keyed by login with the client code as fallback."""
    return _keyed(map_fields(tables["klientai"], {**KLIENTAI_FIELDS, "_order": "kodas"}), "_order")

