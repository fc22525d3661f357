"""IPv4 and MAC address expressions.

Billing sources store IPv4 addresses as signed or unsigned 32-bit integers,
dotted text, CIDR text or 16-byte binary; MAC addresses arrive in colon,
dash, dotted and bare-hex layouts. Every conversion here is a built-in Spark
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billshift.functions.text import col_

TWO_32 = 1 << 32
TWO_31 = 1 << 31

DOTTED_QUAD = r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})"
ZERO_MAC = "00:00:00:00:00:00"


def unsigned_ip(c: Column | str) -> Column:
    """A signed or unsigned 32-bit address modulo 2^32; NULL when it is NULL or outside -2^31 .. 2^32-1."""
    v = col_(c).cast("long")
    return F.when((v >= F.lit(-TWO_31)) & (v < F.lit(TWO_32)), F.pmod(v, F.lit(TWO_32)))


def int_to_ip(c: Column | str) -> Column:
    """Dotted quad of a signed or unsigned 32-bit integer.

    The value is taken modulo 2^32, so -1062731519 and 3232235777 both give
    192.168.1.1. NULL when the input is NULL or outside -2^31 .. 2^32-1.
    """
    u = unsigned_ip(c)
    octets = [F.shiftright(u, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]
    return F.when(u.isNotNull(), F.concat_ws(".", *octets))


def ip_to_int(c: Column | str) -> Column:
    """Unsigned integer of text that is exactly a dotted quad with octets <= 255."""
    s = col_(c)
    parts = [F.regexp_extract(s, rf"^{DOTTED_QUAD}\z", i).try_cast("long") for i in (1, 2, 3, 4)]
    ok = s.rlike(rf"^{DOTTED_QUAD}\z")
    for p in parts:
        ok = ok & (p <= F.lit(255))
    value = parts[0] * F.lit(1 << 24) + parts[1] * F.lit(1 << 16) + parts[2] * F.lit(1 << 8) + parts[3]
    return F.when(ok, value)


def first_dotted_quad(c: Column | str) -> Column:
    """The first run of four dot-separated 1-3 digit groups in a text, or NULL."""
    found = F.regexp_extract(col_(c), f"({DOTTED_QUAD})", 1)
    return F.when(found != F.lit(""), found)


def prefix_to_netmask(n: Column | str) -> Column:
    """Netmask 2^32 - 2^(32-n) of a prefix length 0..32, as a dotted quad."""
    n = col_(n).try_cast("int")
    ok = (n >= 0) & (n <= 32)
    # Powers of two up to 2^32 are exact in a double.
    mask = F.lit(TWO_32) - F.pow(F.lit(2.0), F.lit(32) - n).cast("long")
    return F.when(ok, int_to_ip(mask))


def binary_to_ip(c: Column | str) -> Column:
    """Dotted quad of the last four bytes of a 16-byte address (IPv4-mapped)."""
    hexed = F.hex(col_(c))
    return int_to_ip(F.conv(F.substring(hexed, 25, 8), 16, 10).cast("long"))


def _pairs(hex12: Column) -> Column:
    return F.concat_ws(":", *[F.substring(hex12, i, 2) for i in range(1, 13, 2)])


def normalize_mac(c: Column | str) -> Column:
    """Colon-separated MAC by ordered rules; the first rule that applies wins.

    1. NULL, '' or '0' give 00:00:00:00:00:00.
    2. A dotted hhhh.hhhh.hhhh anywhere gives its twelve digits as pairs.
    3. Exactly ten hex digits give '00:' followed by those digits as pairs.
    4. A run of twelve hex digits anywhere gives the first such run as pairs.
    5. Otherwise every '.' and '-' becomes ':'.
    Letter case is kept and nothing is trimmed.
    """
    s = col_(c).cast("string")
    h = "[0-9A-Fa-f]"
    dotted = F.regexp_extract(s, f"({h}{{4}})\\.({h}{{4}})\\.({h}{{4}})", 0)
    run12 = F.regexp_extract(s, f"{h}{{12}}", 0)
    return (
        F.when(s.isNull() | (s == "") | (s == "0"), F.lit(ZERO_MAC))
        .when(dotted != "", _pairs(F.replace(dotted, F.lit("."), F.lit(""))))
        .when(s.rlike(rf"^{h}{{10}}\z"), F.concat(F.lit("00:"), F.concat_ws(":", *[F.substring(s, i, 2) for i in range(1, 11, 2)])))
        .when(run12 != "", _pairs(run12))
        .otherwise(F.translate(s, ".-", "::"))
    )


def is_canonical_mac(c: Column | str) -> Column:
    """Six two-hex-digit pairs joined by ':'."""
    return col_(c).rlike(r"^[0-9a-fA-F]{2}(:[0-9a-fA-F]{2}){5}\z")


CIDR = f"({DOTTED_QUAD})/([0-9]+)"


def cidr_ip(c: Column | str) -> Column:
    """The address of 'a.b.c.d/n' text, else the first dotted quad in the text, else NULL."""
    s = col_(c)
    return F.when(s.rlike(CIDR), F.regexp_extract(s, CIDR, 1)).otherwise(first_dotted_quad(s))


def cidr_netmask(c: Column | str) -> Column:
    """The netmask of 'a.b.c.d/n' text as a dotted quad; NULL without a prefix."""
    s = col_(c)
    return F.when(s.rlike(CIDR), prefix_to_netmask(F.regexp_extract(s, CIDR, 6)))


def nas_port_parts(c: Column | str) -> tuple[Column, Column]:
    """(NAS IP, port) of 'ip#port' text; both NULL without '#'."""
    s = col_(c)
    parts = F.split(s, "#", -1)
    has = F.instr(s, "#") > 0
    return F.when(has, F.get(parts, 0)), F.when(has, F.get(parts, 1))
