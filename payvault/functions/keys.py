"""Business-key normalisation and Data Vault hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(value) -> Column:
    """Lower-case hex MD5 of the value's text (UTF-8 bytes; decimal text for numbers).

    128 bits, so a billion keys practically never collide, unlike a 64-bit
    or 32-bit hash.
    """
    return F.md5(_col(value).cast("string"))


def currency_code3(code) -> Column:
    """Three-character currency code: integers are zero-padded ('42' -> '042')."""
    return F.lpad(_col(code).cast("string"), 3, "0")
