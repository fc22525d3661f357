"""The target system's import file: one line per account.

An account frame has a ``login`` and a ``password`` column and one column per
target field named by its wire name (``1.GID``, ``3.FIO``, ``4.TP_ID``...).
Each line is ``login<TAB>password<TAB>`` followed by ``NAME="value"<TAB>`` for
every present field in byte order of the wire names. The rules run in this
order: uid from login, drop falsy logins, strip login white space, default
password, skip fields, tariff remap, one of date / comment / numeric check,
remove the text NULL, drop falsy values, split full addresses, emit, then the
skip flags and extra parameters.

Everything is a column expression over one row, so rendering is a narrow
transformation; only the final sort by record key shuffles (range
partitioning), which makes part files come out in key order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billshift.functions.dates import export_date
from billshift.functions.text import is_digits, remove_null_text, single_line, strip_white_space, truthy

DEFAULT_PASSWORD = "-"
DATE_FIELD = re.compile(r"CONTRACT_DATE|REGISTRATION|PASPORT_DATE|DATE")
SKIP_ERROR_FLAGS = "SKIP_ERRORS=1\t4.INTERNET_SKIP_FEE=1\t9.SKIP_FEE\t"
RESERVED = ("login", "password", "record_key")


def wire(name: str) -> Column:
    return F.col(f"`{name}`")


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def wire_sort_key(name: str) -> bytes:
    return name.encode("utf-8")


def field_columns(df: DataFrame, skip: Iterable[str] = ()) -> list[str]:
    skip = set(skip) | {"LOGIN", "PASSWORD"}
    return sorted((c for c in df.columns if c not in RESERVED and c not in skip), key=wire_sort_key)


def _one_line(v: Column) -> Column:
    """Tabs and line breaks would break the line format; they become spaces."""
    return F.regexp_replace(v, r"[\t\r\n]", " ")


def field_kind(name: str) -> str:
    """Which value rule a field follows: date, comments, money, flag or plain."""
    if DATE_FIELD.search(name):
        return "date"
    if "COMMENTS" in name:
        return "comments"
    if name in ("1.CREDIT", "5.SUM"):
        return "money"
    if name == "1.DISABLE":
        return "flag"
    return "plain"


def export_value(kind: Column | str, raw: Column) -> Column:
    """The value a field is written with, or NULL when the field is left out.

    ``kind`` may be a literal or a column, so one expression serves every field.
    """
    kind = F.lit(kind) if isinstance(kind, str) else kind
    v = raw.cast("string")
    present = truthy(v)
    shaped = F.when(kind == "date", export_date(v)).when(kind == "comments", single_line(v)).otherwise(v)
    checked = (
        F.when(kind == "money", present & v.rlike("[0-9]"))
        .when(kind == "flag", present & v.rlike("^[0-9]+$"))
        .otherwise(present)
    )
    cleaned = remove_null_text(shaped)
    return F.when(checked & truthy(cleaned), _one_line(cleaned))


def _item(name: str | Column, value: Column) -> Column:
    n = F.lit(name) if isinstance(name, str) else name
    return F.concat(n, F.lit('="'), value, F.lit('"\t'))


def _address_items(raw: Column, delimiter1: str, delimiter2: str) -> Column:
    d1 = re.escape(delimiter1)
    d2 = re.escape(delimiter2 or "")
    pat = f"(.+){d1}(.+){d2}(.{{0,10}})\\z"
    g = [F.regexp_extract(raw, pat, i) for i in (1, 2, 3)]
    street = F.when(g[0] != "", g[0]).otherwise(raw)
    build = F.when(g[1] != "", _item("3.ADDRESS_BUILD", g[1]))
    flat = F.when(g[2] != "", _item("3.ADDRESS_FLAT", g[2]))
    return F.concat_ws("", _item("3.ADDRESS_STREET", street), build, flat)


def render_fields(names: list[str], address_delimiters: tuple[str, str] | None = None) -> Column:
    """All ``NAME="value"<TAB>`` items of a row, in the order of ``names``.

    The fields travel as one array of (name, kind, value) and a single lambda
    applies the rules, so the generated code does not grow with the number of
    fields a source has.
    """
    fields = F.expr("array(" + ", ".join(f"named_struct('n', {_sql_text(n)}, 'k', '{field_kind(n)}', 'v', CAST({_sql_name(n)} AS STRING))" for n in names) + ")")
    items = F.transform(fields, lambda f: _item(f["n"], export_value(f["k"], f["v"])))
    rendered = F.array_join(items, "")
    if address_delimiters and "3.ADDRESS_FULL" in names:
        # The full address expands into street, building and flat items in its own place.
        full = export_value("plain", wire("3.ADDRESS_FULL"))
        before = [n for n in names if wire_sort_key(n) < wire_sort_key("3.ADDRESS_FULL")]
        after = [n for n in names if wire_sort_key(n) > wire_sort_key("3.ADDRESS_FULL")]
        parts = [render_fields(before)] if before else []
        parts.append(F.when(full.isNotNull(), _address_items(full, *address_delimiters)))
        if after:
            parts.append(render_fields(after))
        return F.concat_ws("", *parts)
    return rendered


def to_import_lines(
    accounts: DataFrame,
    key: str = "login",
    skip_fields: Sequence[str] = (),
    tariff_map: DataFrame | None = None,
    address_delimiters: tuple[str, str] | None = None,
    skip_errors: bool = False,
    add_params: Sequence[str] = (),
    default_password: str = DEFAULT_PASSWORD,
    login_to_uid: bool = False,
) -> DataFrame:
    """(record_key, line) per account with a truthy login."""
    df = accounts
    if tariff_map is not None and "4.TP_ID" in df.columns:
        m = tariff_map.filter(truthy("new")).select(F.col("old").alias("_old"), F.col("new").alias("_new"))
        df = df.join(m, wire("4.TP_ID").cast("string") == m["_old"], "left")
        df = df.withColumn("4.TP_ID", F.coalesce(F.col("_new"), wire("4.TP_ID").cast("string"))).drop("_old", "_new")
    if login_to_uid:
        uid = wire("1.UID") if "1.UID" in df.columns else F.lit(None).cast("string")
        df = df.withColumn("1.UID", F.when(truthy(uid), uid.cast("string")).when(is_digits("login"), F.col("login")))
    record_key = F.col(key) if key in df.columns else F.col("login")
    df = df.filter(truthy(record_key))

    names = field_columns(df, skip_fields)
    tail = ""
    if skip_errors:
        tail += SKIP_ERROR_FLAGS
    if add_params:
        tail += "".join(f"{p}\t" for p in add_params)
    password = F.when(truthy("password"), _one_line(F.col("password"))).otherwise(F.lit(default_password))
    line = F.concat(
        _one_line(strip_white_space(F.col("login"))),
        F.lit("\t"),
        password,
        F.lit("\t"),
        render_fields(names, address_delimiters) if names else F.lit(""),
        F.lit(tail),
    )
    return df.select(record_key.alias("record_key"), line.alias("line"))


def write_import_file(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write lines sorted by record key in byte order; part files follow the key order."""
    lines.orderBy("record_key").select("line").write.mode(mode).text(path)
