"""Decoding raw bytes from legacy text files.

Landing files mix UTF-8 and Windows-1251 lines. Spark's ``decode`` has no
Windows-1251 codec, so a line that is not valid UTF-8 is decoded as
ISO-8859-1 (one character per byte) and its upper half is translated to the
Windows-1251 characters. The translation string is generated from Python's
codec; byte 0x98 has no character and becomes U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billshift.functions.text import col_

_LATIN1_UPPER = "".join(chr(i) for i in range(0x80, 0x100))
# Windows-1251 characters for bytes 0x80..0xFF, in byte order.
_CP1251_UPPER = bytes(range(0x80, 0x100)).decode("cp1251", errors="replace")


def cp1251_to_text(b: Column | str) -> Column:
    """Decode bytes as Windows-1251."""
    return F.translate(F.decode(col_(b), "ISO-8859-1"), _LATIN1_UPPER, _CP1251_UPPER)


def is_utf8(b: Column | str) -> Column:
    return F.is_valid_utf8(col_(b).cast("string"))


def detect_encoding(b: Column | str) -> Column:
    return F.when(is_utf8(b), F.lit("utf-8")).otherwise(F.lit("windows-1251"))


def utf8_or_cp1251(b: Column | str) -> Column:
    """Text of a byte string: UTF-8 when the bytes are valid UTF-8, Windows-1251 otherwise."""
    b = col_(b)
    return F.when(is_utf8(b), b.cast("string")).otherwise(cp1251_to_text(b))


def repair_mislabelled(c: Column | str) -> Column:
    """Text that was Windows-1251 bytes stored in a column read as Latin-1."""
    return F.translate(col_(c), _LATIN1_UPPER, _CP1251_UPPER)


# Characters Windows-1251 can hold: ASCII and the upper half (without the unassigned byte).
_CP1251_CLASS = "\\x00-\\x7F" + "".join(ch for ch in _CP1251_UPPER if ch != "\ufffd").replace("\\", "\\\\").replace("]", "\\]").replace("^", "\\^").replace("-", "\\-")


def text_to_cp1251(c: Column | str) -> Column:
    """Encode text as Windows-1251 bytes; characters it cannot hold become '?'."""
    s = F.regexp_replace(col_(c), f"[^{_CP1251_CLASS}]", "?")
    return F.encode(F.translate(s, _CP1251_UPPER.replace("\ufffd", ""), _LATIN1_UPPER.replace("\x98", "")), "ISO-8859-1")
