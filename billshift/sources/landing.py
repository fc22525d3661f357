"""Raw text files as they land: decoding, line order and cell binding.

Files are held as rows of (file_name, line_no, kind, line bytes). A file can
also be loaded from disk with :func:`read_landing_files`, which keeps the line
order by numbering lines within each file. The order (file_name, line_no) is
the only order every file job relies on: "last line wins" and "first
appearance" are both expressed over it, never over partition order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.functions.encoding import detect_encoding, utf8_or_cp1251
from billshift.functions.text import cut_quotes, strip_trailing_cr
from billshift.operators.ranking import DEFAULT_GROUP_LIMIT, rank_within

LINE_KEY = ("file_name", "line_no")


def read_landing_files(spark: SparkSession, paths: str | Sequence[str], kind: str, group_limit: int = DEFAULT_GROUP_LIMIT) -> DataFrame:
    """Load text files into landing rows (file_name, line_no, kind, line).

    Lines are split at LF only (a lone CR stays inside the line, a CR before
    LF stays at the end of the bytes). Line numbers come from the byte offset
    of each line within its file, so they do not depend on partitioning.
    """
    raw = spark.read.option("lineSep", "\n").option("wholetext", "false").text(paths)
    raw = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").cast("binary").alias("line"),
    )
    # A very large file is split across tasks instead of numbered in one.
    numbered = rank_within(raw, ["file_name"], ["_block", "_seq"], rank_col="line_no", group_limit=group_limit)
    return numbered.select("file_name", F.col("line_no").cast("long"), F.lit(kind).alias("kind"), "line")


def lines_of_kind(landing: DataFrame, kind: str, decode: str = "utf-8") -> DataFrame:
    """Rows of one kind as (file_name, line_no, text), one trailing CR removed.

    ``decode`` is 'utf-8' for files known to be UTF-8, or 'auto' to decode each
    line as UTF-8 when valid and as Windows-1251 otherwise.
    """
    rows = landing.filter(F.col("kind") == F.lit(kind))
    text = utf8_or_cp1251("line") if decode == "auto" else F.col("line").cast("string")
    return rows.select("file_name", "line_no", strip_trailing_cr(text).alias("text"))


def decode_lines(landing: DataFrame) -> DataFrame:
    """Every landing row decoded: file_name, line_no, kind, encoding, text."""
    return landing.select(
        "file_name",
        "line_no",
        "kind",
        detect_encoding("line").alias("encoding"),
        strip_trailing_cr(utf8_or_cp1251("line")).alias("text"),
    )


def split_cells(text: Column | str, delimiter: str = "\t") -> Column:
    """Cells of a line; trailing empty cells are kept (they are present but empty)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.split(t, delimiter, -1)


def cell(cells: Column | str, i: int) -> Column:
    """Zero-based cell, NULL when the line has fewer cells."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return F.get(c, i)


def bind_cells(
    lines: DataFrame,
    fields: Sequence[str | None],
    delimiter: str = "\t",
    strip_quotes: bool = True,
    text_col: str = "text",
) -> DataFrame:
    """Bind cells to names by position (a delimited-file read).

    ``fields[i]`` names cell i; ``None`` skips a cell and surplus cells are
    ignored. Missing cells are NULL. Cells that share a name are concatenated.
    With ``strip_quotes`` one leading and one trailing quote is cut per cell.
    """
    cells = split_cells(text_col, delimiter)
    by_name: dict[str, list[Column]] = {}
    for i, name in enumerate(fields):
        if not name:
            continue
        c = cell(cells, i)
        if strip_quotes:
            c = cut_quotes(c)
        by_name.setdefault(name, []).append(c)
    bound = [(parts[0] if len(parts) == 1 else F.concat_ws("", *parts)).alias(name) for name, parts in by_name.items()]
    keep = [c for c in lines.columns if c != text_col]
    return lines.select(*keep, *bound)


def read_tariff_map(landing: DataFrame) -> DataFrame:
    """Tariff migration map: one row per distinct old id, the latest line winning.

    Each line splits at its first '='; a line without '=' has new = NULL.
    Text is kept exactly.
    """
    lines = lines_of_kind(landing, "tariff_map")
    has_eq = F.instr("text", "=") > 0
    pairs = lines.select(
        F.when(has_eq, F.substring_index("text", "=", 1)).otherwise(F.col("text")).alias("old"),
        F.when(has_eq, F.expr("substring(text, instr(text, '=') + 1)")).alias("new"),
        F.struct("file_name", "line_no").alias("_at"),
    )
    return pairs.groupBy("old").agg(F.max_by("new", "_at").alias("new"))


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    fields: Sequence[str | None],
    delimiter: str = "\t",
    kind: str = "delimited",
    strip_quotes: bool = True,
) -> DataFrame:
    """Read delimited text files and bind cells to ``fields`` by position.

    Lines split at LF; each line is decoded as UTF-8 or, when invalid,
    Windows-1251, and one trailing CR is removed. Quotes do not protect
    delimiters. The result keeps (file_name, line_no) for line order.
    """
    landing = read_landing_files(spark, paths, kind)
    return bind_cells(lines_of_kind(landing, kind, decode="auto"), fields, delimiter=delimiter, strip_quotes=strip_quotes)
