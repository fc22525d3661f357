"""HTML review page of an export, for checking accounts before loading.

The caption says how many accounts there are. Every used field (present in some
account) gets a column, under a heading for its part of the account; every
account gets a row with a cell per used field, empty where absent. Dates are normalised and
the text NULL removed, but the numeric checks and tariff remapping of the
import file are not applied, so whoever checks the page sees the values as
extracted. Values are HTML-escaped.
"""

from __future__ import annotations

import html
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billshift.functions.dates import export_date
from billshift.functions.text import remove_null_text, strip_white_space, truthy
from billshift.sinks.import_lines import DATE_FIELD, DEFAULT_PASSWORD, field_columns, wire


#: Headings of the column groups, by the number before the dot of a field's name.
GROUPS = {"1": "Account", "3": "Personal data", "4": "Internet", "5": "Payment"}


def used_columns(accounts: DataFrame, key: Column, skip=()) -> tuple[int, list[str]]:
    """How many accounts have a ``key``, and the field columns that are not NULL in some account, in byte order.

    One aggregation row (one count per column) comes back to the driver to
    fix the page layout; no account data does.
    """
    names = field_columns(accounts, skip)
    used = [F.count(wire(n)).alias(f"c{i}") for i, n in enumerate(names)]
    counts = accounts.agg(F.count_if(truthy(key)).alias("accounts"), *used).first()
    return counts["accounts"], [n for i, n in enumerate(names) if counts[f"c{i}"] > 0]


def escape_html(c: Column) -> Column:
    for ch, rep in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(ch), F.lit(rep))
    return c


def _cells(names: list[str]) -> Column:
    """One <td> per field; a single lambda over (is_date, value) pairs keeps the generated code small."""
    fields = F.array(*[F.struct(F.lit(bool(DATE_FIELD.search(n))).alias("d"), wire(n).cast("string").alias("v")) for n in names])

    def cell(f):
        v = F.coalesce(f["v"], F.lit(""))
        v = F.when(f["d"], F.coalesce(export_date(v), F.lit(""))).otherwise(v)
        return F.concat(F.lit("<td>"), escape_html(remove_null_text(v)), F.lit("</td>"))

    return F.array_join(F.transform(fields, cell), "")


def table_head(names: list[str], accounts: int) -> str:
    """The page's opening: a caption, a row of group headings and a row of field names."""
    groups = [("Sign-in", 2)] + [(heading, len(list(own))) for heading, own in groupby(names, lambda n: GROUPS.get(n.split(".")[0], "Other"))]
    headings = "".join(f'<th scope="colgroup" colspan="{n}">{heading}</th>' for heading, n in groups)
    fields = "".join(f'<th scope="col">{html.escape(n)}</th>' for n in ["Login", "Password", *names])
    return f"<table>\n<caption>{accounts} accounts to check before loading</caption>\n<thead>\n<tr>{headings}</tr>\n<tr>{fields}</tr>\n</thead>\n"


def to_html_rows(accounts: DataFrame, header: str = "", default_password: str = DEFAULT_PASSWORD, key: str = "login", skip=()) -> DataFrame:
    """(seq, record_key, html): the page as ordered pieces (header, one row per account, footer)."""
    record_key = F.col(key) if key in accounts.columns else F.col("login")
    number, names = used_columns(accounts, record_key, skip)
    rows = accounts.filter(truthy(record_key))
    head = header + table_head(names, number)
    password = F.when(truthy("password"), F.col("password")).otherwise(F.lit(default_password))
    row = F.concat(
        F.lit("<tr><td>"),
        escape_html(strip_white_space(F.col("login"))),
        F.lit("</td><td>"),
        escape_html(password),
        F.lit("</td>"),
        _cells(names) if names else F.lit(""),
        F.lit("</tr>\n"),
    )
    body = rows.select(F.lit(1).alias("seq"), record_key.cast("string").alias("record_key"), row.alias("html"))
    spark = accounts.sparkSession
    edges = spark.createDataFrame([(0, "", head), (2, "", "</table>\n")], "seq int, record_key string, html string")
    return edges.unionByName(body)


def write_html(pieces: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the page range-partitioned in order: concatenating the part files in name order gives the page."""
    # Each piece ends with a line break, which the text writer adds back.
    body = F.regexp_replace("html", "\n$", "").alias("html")
    pieces.orderBy("seq", "record_key").select(body).write.mode(mode).text(path)

