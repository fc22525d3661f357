"""Jobs over landed text files: subscriber imports, deposits, cards, devices, router listings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.functions.dates import export_date, first_dmy_date, legacy_date
from billshift.functions.money import parse_decimal
from billshift.functions.net import ip_to_int
from billshift.functions.text import remove_null_text, truthy
from billshift.operators.devices import import_nas
from billshift.operators.ranking import ordinal
from billshift.plans.common import DEFAULT_LOAD_TIME, table
from billshift.sinks.parts import PART_KEYS, create_parts, read_parts, update_parts
from billshift.sources import files
from billshift.sources.landing import decode_lines, lines_of_kind
from billshift.workdir import new_work_dir

ACCOUNT_RECORD_COLUMNS = (
    "login",
    "password",
    "contract_id",
    "fio",
    "street",
    "ip",
    "netmask",
    "comments",
    "sum",
    "tp_name",
    "tp_num",
    "phone",
    "cel_phone",
    "registration",
    "nas_port",
    "nas_ip",
    "port",
)


def _landing(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "landing_lines")


def repair_encoding_job(spark: SparkSession, base: str) -> DataFrame:
    """Every landed line decoded as UTF-8 when valid, else Windows-1251."""
    return decode_lines(_landing(spark, base))


def tariff_numbers(cleaned: DataFrame) -> DataFrame:
    """(tp_name, tp_num): distinct exact tariff names numbered 10, 20, 30... by first appearance."""
    first = cleaned.filter(F.col("tp").isNotNull()).groupBy(F.col("tp").alias("tp_name")).agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
    numbered = ordinal(first, ["_first"], col="_pos")
    return numbered.select("tp_name", (F.col("_pos") * 10).cast("int").alias("tp_num"))


def account_records(landing: DataFrame, exchange_rate: float | None = None) -> DataFrame:
    """One cleaned account row per login from the subscriber import files; the last line wins.

    Lines whose login is missing, empty or 0 are dropped, but their tariff names are numbered.
    """
    cleaned = files.clean_account_cells(files.account_file_cells(landing), exchange_rate)
    numbers = tariff_numbers(cleaned)
    kept = cleaned.filter(truthy("login"))
    rest = [c for c in ACCOUNT_RECORD_COLUMNS if c not in ("login", "tp_num")]
    last = kept.groupBy("login").agg(F.max_by(F.struct(*rest), F.struct("file_name", "line_no")).alias("_r"))
    out = last.select("login", "_r.*").join(numbers, "tp_name", "left")
    return out.select(*ACCOUNT_RECORD_COLUMNS)


def file_account_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Subscriber import files parsed into one cleaned account row per login."""
    return account_records(_landing(spark, base))


def _account_cells(spark: SparkSession, base: str) -> DataFrame:
    return files.account_file_cells(_landing(spark, base))


def legacy_dates_job(spark: SparkSession, base: str) -> DataFrame:
    """Registration cells in dd.mm.yyyy or dd.mm.yy form converted to ISO."""
    cells = _account_cells(spark, base)
    return cells.select("file_name", "line_no", "registration", legacy_date("registration").alias("iso"))


def export_dates_job(spark: SparkSession, base: str) -> DataFrame:
    """Registration cells under the export's date rule."""
    cells = _account_cells(spark, base)
    return cells.select("file_name", "line_no", "registration", export_date("registration").alias("export"))


def export_money(c):
    """Money value check of the export: falsy or digitless values are dropped, 'NULL' text removed."""
    c = F.col(c) if isinstance(c, str) else c
    cleaned = remove_null_text(c)
    return F.when(truthy(c) & c.rlike("[0-9]") & truthy(cleaned), cleaned)


def export_values_job(spark: SparkSession, base: str) -> DataFrame:
    """Money cells under the export's value checks."""
    cells = _account_cells(spark, base)
    return cells.select("file_name", "line_no", "sum", export_money("sum").alias("export"))


def sync_deposits(landing: DataFrame, target_users: DataFrame, target_bills: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New bills table and the changes: every bill of a listed login gets that login's latest new sum.

    Returns (bills, changes): bills has every input bill with ``changed``;
    changes lists (login, uid, bill id, new deposit) for each changed bill.
    """
    updates = files.latest_deposit_updates(landing).filter(F.col("new_sum").isNotNull())
    owners = target_users.select(F.col("id").alias("login"), F.col("uid").alias("_uid"))
    per_uid = updates.join(owners, "login", "inner")
    bills = target_bills.join(per_uid, target_bills["uid"] == per_uid["_uid"], "left")
    changed = F.col("_uid").isNotNull()
    new_bills = bills.select(
        "id",
        "uid",
        F.when(changed, F.col("new_sum")).otherwise(F.col("deposit")).cast("decimal(20,6)").alias("deposit"),
        "registration",
        changed.alias("changed"),
    )
    changes = bills.filter(changed).select("login", "uid", F.col("id").alias("bill_id"), F.col("new_sum").alias("deposit"))
    return new_bills, changes


def sync_deposits_job(spark: SparkSession, base: str) -> DataFrame:
    """Target bills with deposits set from the deposit files, flagged where changed."""
    bills, _ = sync_deposits(_landing(spark, base), table(spark, base, "target_users"), table(spark, base, "target_bills"))
    return bills


def sync_stored_deposits(landing: DataFrame, target_users: DataFrame, bills: str) -> list[int]:
    """Set the listed logins' deposits in the bills table stored in parts at ``bills``; returns the parts that were written."""
    _, changes = sync_deposits(landing, target_users, read_parts(landing.sparkSession, bills))
    return update_parts(changes.select(F.col("bill_id").alias("id"), "deposit"), bills, "id")


def stored_deposit_sync_job(spark: SparkSession, base: str, part_keys: int = PART_KEYS) -> DataFrame:
    """The target's bills, stored in parts, after a deposit sync that wrote only the parts with changed deposits."""
    bills = f"{new_work_dir(spark, 'deposit-sync')}/bills"
    create_parts(table(spark, base, "target_bills"), bills, "id", part_keys)
    sync_stored_deposits(_landing(spark, base), table(spark, base, "target_users"), bills)
    return read_parts(spark, bills)


def import_cards(landing: DataFrame, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Target card rows from the card files."""
    rows = files.card_rows(landing)
    return rows.select(
        "file_name",
        "line_no",
        F.col("c0").alias("number"),
        F.lit("").alias("serial"),
        F.lit(1).cast("int").alias("aid"),
        first_dmy_date("c5").alias("expire"),
        parse_decimal("c3", comma_decimal=False).alias("sum"),
        F.col("c2").alias("pin"),
        F.lit(load_time).cast("timestamp").alias("created"),
        F.when(F.octet_length("c7") > 6, 1).otherwise(0).cast("int").alias("status"),
    )


def import_cards_job(spark: SparkSession, base: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Prepaid cards from the card files as target card rows."""
    return import_cards(_landing(spark, base), load_time)


def import_nas_job(spark: SparkSession, base: str) -> DataFrame:
    """Network access servers from the device files."""
    return import_nas(_landing(spark, base))


def ips_to_ints_job(spark: SparkSession, base: str) -> DataFrame:
    """Dotted device IPs from the device files as unsigned integers."""
    rows = files.nas_rows(_landing(spark, base), with_missing_as_empty=False)
    return rows.select("file_name", "line_no", "nas_ip", ip_to_int("nas_ip").alias("ip_int"))


COMMENT_LINE = r"^\s{0,2}([0-9]+)\s+;;;\s+(.+)$"
#: login, service, password (may hold blanks inside), profile and address, in padded columns
SECRET_LINE = rf"^\s+(\w+)\s+(\w+)\s+(\S|\S.*\S)\s+(\w+)\s+((?:[0-9]{{1,3}}\.){{3}}[0-9]{{1,3}})\s*\z"


def mikrotik_secrets(landing: DataFrame) -> DataFrame:
    """PPP secret entries from router listings: a ';;;' comment line followed by its secret line."""
    lines = lines_of_kind(landing, "ppp_secrets")
    comments = lines.filter(F.col("text").rlike(COMMENT_LINE)).select(
        "file_name",
        (F.col("line_no") + 1).alias("_next"),
        F.regexp_extract("text", COMMENT_LINE, 1).try_cast("int").alias("number"),
        F.regexp_replace(F.regexp_extract("text", COMMENT_LINE, 2), r"\s+$", "").alias("comment"),
    )
    secrets = lines.filter(F.col("text").rlike(SECRET_LINE)).select(
        F.col("file_name").alias("_file"),
        F.col("line_no").alias("_line"),
        *[F.regexp_extract("text", SECRET_LINE, i).alias(n) for i, n in enumerate(["login", "service", "password", "profile", "ip"], start=1)],
    )
    pairs = comments.join(secrets, (comments["file_name"] == secrets["_file"]) & (comments["_next"] == secrets["_line"]), "inner")
    return pairs.select("file_name", "number", "comment", "login", "service", "password", "profile", "ip")


def mikrotik_secrets_job(spark: SparkSession, base: str) -> DataFrame:
    """PPP secrets from the router listings."""
    return mikrotik_secrets(_landing(spark, base))


# Wire names of the cleaned file record columns in the import file.
FILE_RECORD_FIELDS = {
    "password": "PASSWORD",
    "contract_id": "3.CONTRACT_ID",
    "fio": "3.FIO",
    "street": "3.ADDRESS_STREET",
    "ip": "4.IP",
    "netmask": "4.NETMASK",
    "comments": "3.COMMENTS",
    "sum": "5.SUM",
    "tp_name": "4.TP_NAME",
    "tp_num": "4.TP_NUM",
    "phone": "3.PHONE",
    "cel_phone": "3._CEL_PHONE",
    "registration": "1.REGISTRATION",
    "nas_port": "4.NAS_PORT",
    "nas_ip": "4.NAS_IP",
    "port": "4.PORT",
}


def file_accounts(landing: DataFrame, exchange_rate: float | None = None) -> DataFrame:
    """Account frame (wire-named fields) from the subscriber import files."""
    records = account_records(landing, exchange_rate)
    cols = [F.col("login")]
    for name, wire_name in FILE_RECORD_FIELDS.items():
        target = "password" if wire_name == "PASSWORD" else wire_name
        cols.append(F.col(name).cast("string").alias(target))
    return records.select(*cols)


def file_import_file_job(spark: SparkSession, base: str) -> DataFrame:
    """Subscriber import files in, import lines for the target system out."""
    from billshift.sinks.import_lines import to_import_lines

    return to_import_lines(file_accounts(_landing(spark, base)), key="login")


def import_file_with_options_job(
    spark: SparkSession,
    base: str,
    static_fields: Mapping[str, object] = MappingProxyType({"4.TP_ID": 3, "5.DESCRIBE": "Migration"}),
    skip_fields: Sequence[str] = ("3.COMMENTS", "4.TP"),
    login_to_uid: bool = True,
    skip_errors: bool = True,
    add_params: str = "1.GID=1000,5.STATUS=5",
) -> DataFrame:
    """Import lines with a site's export options: fixed and skipped fields, login as uid, tariff map, flags and extra parameters.

    Without fixed and skipped fields, switches and ``add_params`` (separated
    by commas) the lines are those of :func:`file_import_file_job`.
    """
    from billshift.sinks.import_lines import to_import_lines
    from billshift.sources.landing import read_tariff_map
    from billshift.sources.vendors.fieldmap import with_static_fields

    landing = _landing(spark, base)
    tariff_map = read_tariff_map(landing)
    if "4.TP_ID" in static_fields:
        # One tariff for all accounts is looked up once; a join on it would have no key.
        fixed = str(static_fields["4.TP_ID"])
        new = tariff_map.filter((F.col("old") == fixed) & truthy("new")).agg(F.max("new")).scalar()
        static_fields, tariff_map = {**static_fields, "4.TP_ID": F.coalesce(new, F.lit(fixed))}, None
    lines = to_import_lines(
        with_static_fields(file_accounts(landing), static_fields),
        skip_fields=skip_fields,
        tariff_map=tariff_map,
        skip_errors=skip_errors,
        add_params=add_params.split(",") if add_params else (),
        login_to_uid=login_to_uid,
    )
    return lines.withColumnRenamed("record_key", "login")


def deposit_sync_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Each bill a deposit sync changes: login, uid, bill id and the new deposit."""
    _, changes = sync_deposits(_landing(spark, base), table(spark, base, "target_users"), table(spark, base, "target_bills"))
    return changes


DEPOSIT_SYNC_REPORT_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(decode(line), '\r$', '') AS t FROM landing_lines WHERE kind = 'deposits'),
c AS (
  SELECT file_name, line_no, regexp_replace(split_part(t, chr(9), 1), '\s', '', 'g') AS login,
         CASE WHEN strpos(t, chr(9)) > 0 THEN split_part(t, chr(9), 2) END AS raw FROM l),
w AS (
  SELECT login, arg_max(raw, (file_name, line_no)) AS raw FROM c WHERE login <> '' GROUP BY login),
v AS (
  SELECT login, CASE WHEN regexp_full_match(replace(raw, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                     THEN CAST(replace(raw, ',', '.') AS DECIMAL(20,6)) END AS deposit FROM w)
SELECT v.login, u.uid, b.id AS bill_id, v.deposit
FROM v JOIN target_users u ON u.id = v.login JOIN target_bills b ON b.uid = u.uid
WHERE v.deposit IS NOT NULL
"""


_UTF8_LINES_SQL = r"""
SELECT file_name, line_no, regexp_replace(decode(line), '\r$', '') AS t FROM landing_lines WHERE kind = '{kind}'
"""

IMPORT_CARDS_SQL = (
    "WITH l AS ("
    + _UTF8_LINES_SQL.format(kind="cards")
    + r"""),
c AS (SELECT file_name, line_no, string_split(t, ',') AS s FROM l WHERE line_no > 1 AND t <> ''),
d AS (SELECT *, coalesce(s[4], '') AS c3, coalesce(s[6], '') AS c5, coalesce(s[8], '') AS c7 FROM c)
SELECT file_name, line_no, coalesce(s[1], '') AS number, '' AS serial, 1::INTEGER AS aid,
  CASE WHEN regexp_matches(c5, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
       THEN regexp_extract(c5, '([0-9]{2})\.([0-9]{2})\.([0-9]{4})', 3) || '-' || regexp_extract(c5, '([0-9]{2})\.([0-9]{2})\.([0-9]{4})', 2)
            || '-' || regexp_extract(c5, '([0-9]{2})\.([0-9]{2})\.([0-9]{4})', 1)
       ELSE '0000-00-00' END AS expire,
  CASE WHEN regexp_full_match(c3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(c3 AS DECIMAL(20,6)) END AS sum,
  coalesce(s[3], '') AS pin, TIMESTAMPTZ '2026-10-01 00:00:00+00' AS created,
  CASE WHEN strlen(c7) > 6 THEN 1 ELSE 0 END::INTEGER AS status
FROM d
"""
)

IPS_TO_INTS_SQL = (
    "WITH l AS ("
    + _UTF8_LINES_SQL.format(kind="nas")
    + r"""),
c AS (SELECT file_name, line_no, string_split(t, chr(9))[2] AS nas_ip FROM l WHERE t <> ''),
p AS (SELECT *, CASE WHEN regexp_full_match(nas_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                     THEN list_transform(string_split(nas_ip, '.'), lambda x: CAST(x AS BIGINT)) END AS o FROM c)
SELECT file_name, line_no, nas_ip,
  CASE WHEN o IS NOT NULL AND list_max(o) <= 255 THEN o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] END AS ip_int
FROM p
"""
)

MIKROTIK_SECRETS_SQL = (
    "WITH l AS ("
    + _UTF8_LINES_SQL.format(kind="ppp_secrets")
    + r"""),
c AS (
  SELECT file_name, line_no, CAST(regexp_extract(t, '^\s{0,2}([0-9]+)\s+;;;\s+(.+)$', 1) AS INTEGER) AS number,
         regexp_replace(regexp_extract(t, '^\s{0,2}([0-9]+)\s+;;;\s+(.+)$', 2), '\s+$', '') AS comment
  FROM l WHERE regexp_matches(t, '^\s{0,2}([0-9]+)\s+;;;\s+(.+)$')),
s AS (
  SELECT file_name, line_no, regexp_extract(t, '^\s+(\w+)\s+(\w+)\s+(\S|\S.*\S)\s+(\w+)\s+((?:[0-9]{1,3}\.){3}[0-9]{1,3})\s*$',
         ['login', 'service', 'password', 'profile', 'ip']) AS g
  FROM l WHERE regexp_matches(t, '^\s+(\w+)\s+(\w+)\s+(\S|\S.*\S)\s+(\w+)\s+((?:[0-9]{1,3}\.){3}[0-9]{1,3})\s*$'))
SELECT c.file_name, c.number, c.comment, s.g.login, s.g.service, s.g.password, s.g.profile, s.g.ip
FROM c JOIN s ON s.file_name = c.file_name AND s.line_no = c.line_no + 1
"""
)

SYNC_DEPOSITS_SQL = (
    DEPOSIT_SYNC_REPORT_SQL.split("SELECT v.login, u.uid")[0]
    + r"""SELECT b.id, b.uid, CAST(coalesce(p.deposit, b.deposit) AS DECIMAL(20,6)) AS deposit, b.registration, p.uid IS NOT NULL AS changed
FROM target_bills b LEFT JOIN (
  SELECT u.uid, v.deposit FROM v JOIN target_users u ON u.id = v.login WHERE v.deposit IS NOT NULL) p ON p.uid = b.uid
"""
)

STORED_DEPOSIT_SYNC_SQL = f"SELECT id, uid, deposit, registration FROM ({SYNC_DEPOSITS_SQL})"


# Code points of the Windows-1251 characters for bytes 0x80..0xFF, from Python's codec.
_CP1251_POINTS = [ord(c) for c in bytes(range(0x80, 0x100)).decode("cp1251", errors="replace")]
_BYTE_AT = "CAST('0x' || substr(hx, 2 * i + 1, 2) AS INTEGER)"

DECODED_LINES_SQL = f"""
SELECT file_name, line_no, kind,
  CASE WHEN u IS NOT NULL THEN 'utf-8' ELSE 'windows-1251' END AS encoding,
  regexp_replace(coalesce(u, list_aggregate(list_transform(range(0, octet_length(line)),
      lambda i: chr(CASE WHEN {_BYTE_AT} < 128 THEN {_BYTE_AT} ELSE {_CP1251_POINTS}[{_BYTE_AT} - 127] END)), 'string_agg', '')), '\\r$', '') AS text
FROM (SELECT file_name, line_no, kind, line, try(decode(line)) AS u, hex(line) AS hx FROM landing_lines)
"""

REPAIR_ENCODING_SQL = DECODED_LINES_SQL

_ACCOUNT_CELL_SQL = (
    "WITH d AS ("
    + DECODED_LINES_SQL
    + r"""),
c AS (SELECT file_name, line_no, string_split(text, chr(9)) AS s FROM d WHERE kind = 'accounts'),
q AS (SELECT file_name, line_no,
        regexp_replace(regexp_replace(s[11], '^[''"]', ''), '[''"]$', '') AS registration,
        regexp_replace(regexp_replace(s[8], '^[''"]', ''), '[''"]$', '') AS sum
      FROM c)
"""
)

LEGACY_DATES_SQL = (
    _ACCOUNT_CELL_SQL
    + r"""SELECT file_name, line_no, registration,
  CASE WHEN regexp_full_match(registration, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
         THEN substr(registration, 7, 4) || '-' || substr(registration, 4, 2) || '-' || substr(registration, 1, 2)
       WHEN regexp_full_match(registration, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
         THEN CASE WHEN CAST(substr(registration, 7, 2) AS INTEGER) > 30 THEN '19' ELSE '20' END
              || substr(registration, 7, 2) || '-' || substr(registration, 4, 2) || '-' || substr(registration, 1, 2)
       ELSE registration END AS iso
FROM q
"""
)

EXPORT_DATES_SQL = (
    _ACCOUNT_CELL_SQL
    + r"""SELECT file_name, line_no, registration,
  CASE WHEN registration IS NULL OR registration = '' OR registration = '0' THEN NULL
       WHEN regexp_matches(registration, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN substr(registration, 1, 10)
       WHEN regexp_matches(registration, '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
         THEN regexp_extract(registration, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', 3) || '-'
              || lpad(regexp_extract(registration, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', 2), 2, '0') || '-'
              || lpad(regexp_extract(registration, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', 1), 2, '0')
       ELSE registration END AS export
FROM q
"""
)

EXPORT_VALUES_SQL = (
    _ACCOUNT_CELL_SQL
    + r"""SELECT file_name, line_no, sum,
  CASE WHEN sum IS NULL OR sum = '' OR sum = '0' OR NOT regexp_matches(sum, '[0-9]') THEN NULL
       WHEN replace(sum, 'NULL', '') IN ('', '0') THEN NULL
       ELSE replace(sum, 'NULL', '') END AS export
FROM q
"""
)


def _file_cell_sql(i: int) -> str:
    """A cell of an account line: quotes cut, then a whole dd.mm.yyyy or dd-mm-yyyy turned into ISO."""
    cut = f"regexp_replace(regexp_replace(s[{i}], '^[''\"]', ''), '[''\"]$', '')"
    iso = f"substr({cut}, 7, 4) || '-' || substr({cut}, 4, 2) || '-' || substr({cut}, 1, 2)"
    return (
        f"CASE WHEN regexp_full_match({cut}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') OR regexp_full_match({cut}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
        f"THEN {iso} ELSE {cut} END"
    )


_QUAD = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
_MASK = "(4294967296 - CAST(pow(2, 32 - n) AS BIGINT))"

FILE_ACCOUNT_RECORDS_SQL = (
    "WITH d AS ("
    + DECODED_LINES_SQL
    + "), c AS (SELECT file_name, line_no, string_split(text, chr(9)) AS s FROM d WHERE kind = 'accounts'), q AS (SELECT file_name, line_no, "
    + ", ".join(f"{_file_cell_sql(i + 1)} AS {name}" for i, name in enumerate(("contract_id", "fio", "login", "password", "street", "ip", "comments", "sum", "tp", "phone", "registration", "nas_port")))
    + " FROM c), "
    + rf"""t AS (SELECT tp, (row_number() OVER (ORDER BY min(file_name), arg_min(line_no, (file_name, line_no))) * 10)::INTEGER AS tp_num
      FROM q WHERE tp IS NOT NULL GROUP BY tp),
r AS (
  SELECT regexp_replace(login, '\s', '', 'g') AS login, password, replace(contract_id, '-', '') AS contract_id, fio, street, comments,
    CASE WHEN regexp_full_match(replace(sum, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(sum, ',', '.') AS DECIMAL(20,6)) END AS sum,
    CASE WHEN regexp_matches(ip, '({_QUAD})/([0-9]+)') THEN regexp_extract(ip, '({_QUAD})/([0-9]+)', 1) ELSE NULLIF(regexp_extract(ip, '{_QUAD}'), '') END AS ip_addr,
    CASE WHEN regexp_matches(ip, '({_QUAD})/([0-9]+)') THEN TRY_CAST(regexp_extract(ip, '({_QUAD})/([0-9]+)', 2) AS INTEGER) END AS n,
    tp AS tp_name, NULLIF(regexp_extract(phone, '_(.+)$', 1), '') AS cel_phone,
    replace(CASE WHEN regexp_extract(phone, '_(.+)$', 1) <> '' THEN regexp_replace(phone, '_(.+)$', '') ELSE phone END, ',', '') AS phone,
    registration, nas_port,
    CASE WHEN strpos(nas_port, '#') > 0 THEN string_split(nas_port, '#')[1] END AS nas_ip,
    CASE WHEN strpos(nas_port, '#') > 0 THEN string_split(nas_port, '#')[2] END AS port,
    row_number() OVER (PARTITION BY regexp_replace(login, '\s', '', 'g') ORDER BY file_name DESC, line_no DESC) AS rn
  FROM q WHERE login IS NOT NULL AND regexp_replace(login, '\s', '', 'g') NOT IN ('', '0'))
SELECT r.login, r.password, r.contract_id, r.fio, r.street, r.ip_addr AS ip,
  CASE WHEN n BETWEEN 0 AND 32 THEN concat_ws('.', ({_MASK} // 16777216)::VARCHAR, ({_MASK} // 65536 % 256)::VARCHAR, ({_MASK} // 256 % 256)::VARCHAR, ({_MASK} % 256)::VARCHAR) END AS netmask,
  r.comments, r.sum, r.tp_name, t.tp_num, r.phone, r.cel_phone, r.registration, r.nas_port, r.nas_ip, r.port
FROM r LEFT JOIN t ON t.tp = r.tp_name WHERE rn = 1
"""
)
