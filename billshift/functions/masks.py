"""Bit-mask and packed-field expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billshift.functions.text import col_


def set_bit_positions(c: Column | str, width: int = 63) -> Column:
    """1-based positions of the set bits, highest first, joined by ','; NULL for 0 or NULL.

    13 gives '4,3,1'. Bits above ``width`` are ignored.
    """
    v = col_(c).cast("long")
    positions = F.filter(F.sequence(F.lit(width), F.lit(1), F.lit(-1)), lambda p: F.bit_get(v, p - 1) == 1)
    joined = F.array_join(positions, ",")
    return F.when(v.isNotNull() & (joined != ""), joined)


def packed_field(c: Column | str, position: int, separator: str = "||") -> Column:
    """Zero-based cell of a text packed with a separator; NULL past the end."""
    parts = F.split(col_(c), _regex_quote(separator))
    return F.get(parts, position)


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)
