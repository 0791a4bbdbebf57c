"""Name normalisation as JVM-side column expressions.

Unicode composition uses the ICU normaliser that ships with Spark, called through
``reflect``, so no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for any Unicode white space.
_SPACE_RUN = r"(?U)\s+"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nfc(c: str | Column) -> Column:
    """Unicode NFC composition (a letter plus combining mark becomes one code point)."""
    c = _col(c)
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))
    return F.when(c.isNotNull(), composed)


def squeeze_spaces(c: str | Column) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), _EDGE_SPACE, ""), _SPACE_RUN, " ")


def empty_as_null(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def clean_name(c: str | Column) -> Column:
    """NFC form, trimmed, inner white space collapsed, empty as null; case kept."""
    return empty_as_null(squeeze_spaces(nfc(c)))


def turkish_lower(c: str | Column) -> Column:
    """Lower case by Turkish rules: dotted capital I becomes i, dotless capital I becomes dotless i."""
    return F.lower(F.translate(_col(c), "İI", "iı"))


def match_key(c: str | Column) -> Column:
    """Key under which spellings differing only by case, spacing or Unicode form coincide."""
    return turkish_lower(clean_name(c))
