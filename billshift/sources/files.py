"""Readers for the delimited files an ISP hands over for migration.

Each reader takes landing rows (see :mod:`billshift.sources.landing`) and
returns a typed DataFrame. Nothing here collects lines to the driver; the file
line order (file_name, line_no) is carried as columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.dates import file_date
from billshift.functions.money import parse_decimal
from billshift.functions.net import cidr_ip, cidr_netmask, nas_port_parts, normalize_mac
from billshift.functions.text import phone_parts, strip_white_space, truthy
from billshift.sources.landing import bind_cells, cell, lines_of_kind, split_cells

# Cell layout of the subscriber import files, in file order.
ACCOUNT_FILE_LAYOUT = (
    "contract_id",
    "fio",
    "login",
    "password",
    "street",
    "ip",
    "comments",
    "sum",
    "tp",
    "phone",
    "registration",
    "nas_port",
)

# Cell layout of the device files, in file order.
NAS_FILE_LAYOUT = ("nas_name", "nas_ip", "mac", "nas_identifier", "nas_describe")


def account_file_cells(landing: DataFrame, layout=ACCOUNT_FILE_LAYOUT) -> DataFrame:
    """Account lines decoded (UTF-8 or Windows-1251 per line) and bound to the layout, quotes cut."""
    lines = lines_of_kind(landing, "accounts", decode="auto")
    return bind_cells(lines, list(layout), delimiter="\t", strip_quotes=True)


def clean_account_cells(cells: DataFrame, exchange_rate: float | None = None) -> DataFrame:
    """Field rules of the subscriber import file, one row per line (lines without login kept).

    Whole-cell dd.mm.yyyy or dd-mm-yyyy dates become ISO in every cell; then
    contract ids lose '-', sums read a comma as a point, 'ip/n' gives the IP and
    its netmask (otherwise the first dotted quad), the phone's text after the
    first '_' becomes the cell phone, and 'ip#port' splits into NAS IP and port.
    """
    named = [c for c in ACCOUNT_FILE_LAYOUT if c in cells.columns]
    df = cells.withColumns({c: file_date(F.col(c)) for c in named})

    phone, cel_phone = phone_parts("phone")
    nas_ip, port = nas_port_parts("nas_port")
    value = parse_decimal("sum")
    if exchange_rate and exchange_rate > 0:
        value = (value * F.lit(exchange_rate).cast("decimal(20,6)")).cast("decimal(20,6)")
    return df.withColumns(
        {
            "login": strip_white_space(F.col("login")),
            "contract_id": F.replace(F.col("contract_id"), F.lit("-"), F.lit("")),
            "sum": value,
            "netmask": cidr_netmask("ip"),
            "ip": cidr_ip("ip"),
            "cel_phone": cel_phone,
            "phone": phone,
            "nas_ip": nas_ip,
            "port": port,
            "tp_name": F.col("tp"),
        }
    )


def deposit_updates(landing: DataFrame) -> DataFrame:
    """(login, new_sum, file_name, line_no) of every non-empty deposit line.

    new_sum reads a comma as a point and is NULL when the cell is not a number.
    """
    lines = lines_of_kind(landing, "deposits")
    cells = split_cells("text")
    rows = lines.select("file_name", "line_no", strip_white_space(cell(cells, 0)).alias("login"), cell(cells, 1).alias("_sum"))
    rows = rows.filter(F.col("login").isNotNull() & (F.col("login") != ""))
    return rows.select("login", parse_decimal("_sum").alias("new_sum"), "file_name", "line_no")


def latest_deposit_updates(landing: DataFrame) -> DataFrame:
    """(login, new_sum): per login, the line with the greatest (file_name, line_no)."""
    rows = deposit_updates(landing)
    return rows.groupBy("login").agg(F.max_by("new_sum", F.struct("file_name", "line_no")).alias("new_sum"))


def card_rows(landing: DataFrame) -> DataFrame:
    """Card lines without the header line of each file and without empty lines.

    Cells split on every comma (quotes protect nothing); missing cells are ''.
    """
    lines = lines_of_kind(landing, "cards")
    lines = lines.filter((F.col("line_no") > 1) & (F.col("text") != ""))
    cells = split_cells("text", ",")
    return lines.select("file_name", "line_no", *[F.coalesce(cell(cells, i), F.lit("")).alias(f"c{i}") for i in range(8)])


def nas_rows(landing: DataFrame, with_missing_as_empty: bool = True) -> DataFrame:
    """Device lines (non-empty) bound to the device layout; quotes are kept."""
    lines = lines_of_kind(landing, "nas").filter(F.col("text") != "")
    cells = split_cells("text")
    cols = []
    for i, name in enumerate(NAS_FILE_LAYOUT):
        c = cell(cells, i)
        cols.append((F.coalesce(c, F.lit("")) if with_missing_as_empty else c).alias(name))
    return lines.select("file_name", "line_no", *cols)


def normalize_nas_mac(c):
    """Device MACs are normalised unless '' or '0'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(truthy(c), normalize_mac(c)).otherwise(c)
