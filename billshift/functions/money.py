"""Money expressions. Amounts stay exact decimals; doubles never appear."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billshift.functions.text import col_

MONEY = "decimal(20,6)"

SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_decimal(c: Column | str, comma_decimal: bool = True) -> Column:
    """Text to decimal(20,6): a comma reads as a point; NULL unless the whole text is a signed decimal."""
    s = col_(c)
    if comma_decimal:
        s = F.replace(s, F.lit(","), F.lit("."))
    return F.when(s.rlike(SIGNED_DECIMAL), s.try_cast(MONEY))


def normalize_money(c: Column | str, exchange_rate: float | None = None, suffix: str | None = None) -> Column:
    """Remove a currency suffix and blanks between digits, read a decimal comma as a point, and convert by a positive rate."""
    s = col_(c)
    if suffix:
        s = F.regexp_replace(s, rf"\s*{suffix}\s*$", "")
    value = parse_decimal(F.regexp_replace(s, r"(?<=[0-9])[\s\u00a0\u202f]+(?=[0-9])", ""))
    if exchange_rate and exchange_rate > 0:
        value = (value * F.lit(exchange_rate).cast("decimal(20,6)")).cast(MONEY)
    return value


def scale_fixed_point(c: Column | str, scale: int = 10**10) -> Column:
    """Integer amount stored scaled by 10^10, to a decimal rounded to two places."""
    return F.round(col_(c).cast("decimal(28,0)") / F.lit(scale).cast("decimal(28,0)"), 2).cast("decimal(20,2)")
