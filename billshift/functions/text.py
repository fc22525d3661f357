"""Text predicates and cleaners shared by every job.

The import format treats a value as absent when it is NULL, the empty string or
the single character ``0``; ``0.00`` and ``' '`` are present. ``truthy`` states
that rule once so that every job agrees on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (spaces, tabs, line breaks, no-break and wide spaces).
WHITE_SPACE = r"\p{IsWhite_Space}"

NUL = "\u0000"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truthy(c: Column | str) -> Column:
    """True when the value, read as text, is neither NULL, '' nor '0'."""
    s = col_(c).cast("string")
    return s.isNotNull() & (s != F.lit("")) & (s != F.lit("0"))


def falsy(c: Column | str) -> Column:
    return ~truthy(c)


def strip_white_space(c: Column | str) -> Column:
    """Remove every white-space character, inner ones included."""
    return F.regexp_replace(col_(c), WHITE_SPACE, "")


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space only."""
    return F.regexp_replace(col_(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def nullif_empty(c: Column | str) -> Column:
    c = col_(c)
    return F.when(c != F.lit(""), c)


def cut_quotes(c: Column | str) -> Column:
    """Cut one leading and one trailing quote character (' or ") from a cell."""
    return F.regexp_replace(F.regexp_replace(col_(c), r"^['\"]", ""), r"['\"]\z", "")


def strip_trailing_cr(c: Column | str) -> Column:
    """Drop one carriage return at the end of a line read with LF line breaks."""
    return F.regexp_replace(col_(c), r"\r\z", "")


def single_line(c: Column | str) -> Column:
    """Each maximal run of CR and LF characters becomes one space."""
    return F.regexp_replace(col_(c), r"[\r\n]+", " ")


def has_word_character(c: Column | str) -> Column:
    """True when the value holds a digit, Latin or Cyrillic letter or '_'."""
    return col_(c).rlike("[0-9A-Za-z_А-я]")


def blank_to_null(c: Column | str) -> Column:
    """NULL for values that start with NUL or carry no word character."""
    c = col_(c)
    return F.when(~c.startswith(NUL) & has_word_character(c), c)


def remove_null_text(c: Column | str) -> Column:
    """Remove every occurrence of the literal text 'NULL'."""
    return F.replace(col_(c), F.lit("NULL"), F.lit(""))


def first_word(c: Column | str) -> Column:
    """Text before the first space, all of it when there is none."""
    return F.substring_index(col_(c), " ", 1)


def is_digits(c: Column | str) -> Column:
    return col_(c).rlike(r"^[0-9]+\z")


def digits_to_long(c: Column | str) -> Column:
    """Trimmed text of digits 0-9 as a long; NULL for anything else."""
    t = trim_white_space(c)
    return F.when(is_digits(t), t.try_cast("long"))


def phone_parts(c: Column | str) -> tuple[Column, Column]:
    """(phone, cell phone): text after the first '_' (when non-empty) is the cell phone; commas leave the phone."""
    v = col_(c)
    tail = F.regexp_extract(v, "_(.+)$", 1)
    has = tail != ""
    head = F.when(has, F.regexp_replace(v, "_(.+)$", "")).otherwise(v)
    return F.replace(head, F.lit(","), F.lit("")), F.when(has, tail)
