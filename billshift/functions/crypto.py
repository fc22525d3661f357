"""Decrypting columns written by a source database's AES function.

MySQL's ``AES_ENCRYPT(text, key)`` uses AES-128 in ECB mode with PKCS
padding and a 16-byte key made by XOR-folding the key string. The key is
folded once on the driver; decryption runs as Spark's built-in
``try_aes_decrypt``, which gives NULL instead of failing on bad input. The
key appears in query plans, so plans of these jobs must not be logged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billshift.functions.text import col_


def fold_mysql_key(key: str | bytes) -> bytes:
    """The 16-byte AES key MySQL derives from a key string."""
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    folded = bytearray(16)
    for i, b in enumerate(raw):
        folded[i % 16] ^= b
    return bytes(folded)


def mysql_aes_decrypt(c: Column | str, key: str | bytes) -> Column:
    """Plain text of a MySQL AES_ENCRYPT value; NULL where decryption fails."""
    k = F.lit(fold_mysql_key(key))
    return F.try_aes_decrypt(col_(c).cast("binary"), k, F.lit("ECB"), F.lit("PKCS")).cast("string")


def mysql_aes_encrypt(c: Column | str, key: str | bytes) -> Column:
    """MySQL-compatible AES_ENCRYPT of a text column (to write values a MySQL source can read)."""
    k = F.lit(fold_mysql_key(key))
    return F.aes_encrypt(col_(c).cast("binary"), k, F.lit("ECB"), F.lit("PKCS"))


def decrypt_passwords(df: DataFrame, col: str, key: str | bytes, out: str = "password") -> DataFrame:
    """Adds ``out`` with ``col`` decrypted."""
    return df.withColumn(out, mysql_aes_decrypt(col, key))
