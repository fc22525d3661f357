"""Date expressions for the forms billing sources use.

Dates stay ISO strings in account frames because sentinels such as
``0000-00-00`` and free text must pass through untouched; no rule here does a
calendar check, and none throws under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billshift.functions.text import col_, truthy

ZERO_DATE = "0000-00-00"


def epoch_to_iso_date(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds as 'yyyy-mm-dd', independent of the session zone."""
    secs = col_(c).cast("long")
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(secs / F.lit(86400)).cast("int")).cast("string")


def epoch_to_timestamp(c: Column | str) -> Column:
    return F.timestamp_seconds(col_(c).cast("long"))


def file_date(c: Column | str) -> Column:
    """A cell that is exactly dd.mm.yyyy or dd-mm-yyyy becomes yyyy-mm-dd."""
    s = col_(c)
    return F.regexp_replace(s, r"^([0-9]{2})([.-])([0-9]{2})\2([0-9]{4})\z", "$4-$3-$1")


def legacy_date(c: Column | str, pivot_year: int = 30) -> Column:
    """Whole-value dd.mm.yyyy and dd.mm.yy to ISO; yy above the pivot reads 19yy.

    yyyy-mm-dd and every other text are returned unchanged.
    """
    s = col_(c)
    long_form = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"
    short_form = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{2})\z"
    yy = F.regexp_extract(s, short_form, 3)
    century = F.when(yy.try_cast("int") > F.lit(pivot_year), F.lit("19")).otherwise(F.lit("20"))
    return (
        F.when(s.rlike(long_form), F.regexp_replace(s, long_form, "$3-$2-$1"))
        .when(s.rlike(short_form), F.concat(century, yy, F.lit("-"), F.regexp_extract(s, short_form, 2), F.lit("-"), F.regexp_extract(s, short_form, 1)))
        .otherwise(s)
    )


def export_date(c: Column | str) -> Column:
    """Date rule of the import file: falsy -> NULL; a leading yyyy-mm-dd is kept;
    a leading d.m.yyyy becomes padded ISO; any other text is unchanged."""
    s = col_(c).cast("string")
    iso = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    dmy = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})"
    return (
        F.when(~truthy(s), F.lit(None).cast("string"))
        .when(s.rlike(iso), F.regexp_extract(s, iso, 1))
        .when(
            s.rlike(dmy),
            F.concat_ws(
                "-",
                F.regexp_extract(s, dmy, 3),
                F.lpad(F.regexp_extract(s, dmy, 2), 2, "0"),
                F.lpad(F.regexp_extract(s, dmy, 1), 2, "0"),
            ),
        )
        .otherwise(s)
    )


def first_dmy_date(c: Column | str) -> Column:
    """yyyy-mm-dd from the first dd.mm.yyyy found in a text, else the zero date."""
    pat = r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})"
    s = F.coalesce(col_(c), F.lit(""))
    return F.when(s.rlike(pat), F.concat_ws("-", F.regexp_extract(s, pat, 3), F.regexp_extract(s, pat, 2), F.regexp_extract(s, pat, 1))).otherwise(
        F.lit(ZERO_DATE)
    )


def utc_date(ts: Column | str, days_offset: int = 0) -> Column:
    """'yyyy-mm-dd' of the UTC day of a timestamp (plus ``days_offset`` days), whatever the session zone."""
    secs = F.unix_timestamp(col_(ts)) + F.lit(days_offset * 86400)
    return epoch_to_iso_date(secs)


def utc_datetime(ts: Column | str) -> Column:
    """'yyyy-mm-dd hh:mm:ss' of a timestamp in UTC, whatever the session zone."""
    secs = F.unix_timestamp(col_(ts))
    of_day = F.pmod(secs, F.lit(86400))
    parts = [F.lpad((of_day / 3600).cast("int").cast("string"), 2, "0"), F.lpad((of_day % 3600 / 60).cast("int").cast("string"), 2, "0"), F.lpad((of_day % 60).cast("string"), 2, "0")]
    return F.concat(epoch_to_iso_date(secs), F.lit(" "), F.concat_ws(":", *parts))


def first_of_next_month(ts: Column | str) -> Column:
    """'yyyy-mm-01' of the UTC month after a timestamp."""
    day = utc_date(ts).cast("date")
    return F.add_months(F.trunc(day, "MM"), 1).cast("string")


def stop_date(c: Column | str) -> Column:
    """Stop dates: spaces removed, 01.01.0001 means none, dd.mm.yy(yy) to ISO."""
    s = F.regexp_replace(col_(c), " ", "")
    return F.when(truthy(s) & (s != F.lit("01.01.0001")), legacy_date(s))
