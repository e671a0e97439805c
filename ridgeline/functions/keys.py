"""Hashed keys and hash-based sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def hash_key(*cols: str | Column) -> Column:
    """Surrogate key: lower-case hex MD5 of the values as text joined by '-', NULL as ''."""
    return F.md5(F.concat_ws("-", *[_text(c) for c in cols]))


def md5_prefix_int(c: str | Column, hex_digits: int) -> Column:
    """The first ``hex_digits`` hex digits of MD5(text) read as a base-16 integer."""
    col = F.col(c) if isinstance(c, str) else c
    return F.conv(F.substring(F.md5(col.cast("string")), 1, hex_digits), 16, 10).cast("decimal(38,0)")


def md5_mod(c: str | Column, modulus: int) -> Column:
    """MD5(text) as a 128-bit integer, modulo ``modulus``.

    Computed from four 32-bit hex chunks with Horner's rule so no value
    exceeds 64 bits: 2^32 is reduced modulo ``modulus`` at every step.
    """
    col = F.col(c) if isinstance(c, str) else c
    h = F.md5(col.cast("string"))
    base = (1 << 32) % modulus
    acc = F.lit(0).cast("bigint")
    for i in range(4):
        chunk = F.conv(F.substring(h, 1 + 8 * i, 8), 16, 10).cast("bigint") % modulus
        acc = (acc * base + chunk) % modulus
    return acc
