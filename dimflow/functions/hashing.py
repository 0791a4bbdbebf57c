"""Change-detection digests of a dimension row, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimflow import schemas

SEPARATOR = "||"


def hash_payload(*cols: str | Column) -> Column:
    """``a||b||...``: each value as text, a null as empty text, no escaping of the separator.

    A decimal(12,2) price renders with exactly two decimals (``25.00``), so the
    digest follows the stored value rather than an unrounded quotient.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(""))
             for c in cols]
    return F.concat_ws(SEPARATOR, *parts)


def record_hash(*cols: str | Column, algorithm: str = "md5") -> Column:
    """Lower-case hex digest of the payload: MD5 by default, SHA-256 on request."""
    cols = cols or schemas.TRACKED
    payload = hash_payload(*cols)
    if algorithm == "md5":
        return F.md5(payload)
    if algorithm == "sha256":
        return F.sha2(payload, 256)
    raise ValueError(f"unknown digest algorithm: {algorithm}")
