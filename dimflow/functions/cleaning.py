"""Typing of delivered text: integers, day-first dates and Turkish-format numbers.

Every parser is a shape check with ``rlike`` followed by exact construction, so a
value either has one meaning or becomes null; nothing is guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimflow import schemas

# The patterns end in \z because $ also matches before a final line end.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DAY_FIRST_DATE = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})"
# d.M.yyyy, optionally followed by HH:mm; or ISO yyyy-MM-dd.
DELIVERED_TIME_PATTERN = (
    r"^(?:[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}(?: [0-9]{2}:[0-9]{2})?|[0-9]{4}-[0-9]{2}-[0-9]{2})\z")
# dd.MM.yyyy HH:mm:ss, with a fraction of up to six digits if there is one.
EXPORTED_TIME_PATTERN = (
    r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-5][0-9](?:\.[0-9]{1,6})?)\z")
# Dots group thousands, the comma is the decimal mark.
TURKISH_NUMBER_PATTERN = r"^-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?\z"
# The other way round: commas group thousands, the dot is the decimal mark and must be there.
DOT_DECIMAL_PATTERN = r"^-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\.[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Surrounding spaces removed; empty text becomes null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != "", trimmed)


def parse_integer(c: str | Column, data_type: str = "bigint") -> Column:
    """Optional minus and digits only; anything else, or an out-of-range value, is null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(data_type))


def parse_day_first_timestamp(c: str | Column) -> Column:
    """``d.M.yyyy``, ``d.M.yyyy HH:mm`` or ``yyyy-MM-dd`` as a wall-clock timestamp.

    Impossible dates such as 31.02.2024 and any other shape give null. Day comes
    first, so 05.08.2024 is the fifth of August. The parts are put in ISO order and
    cast at once, as taking each out by itself would match the text anew every time.
    """
    c = _col(c)
    iso = F.regexp_replace(c, DAY_FIRST_DATE, "$3-$2-$1")
    return F.when(c.rlike(DELIVERED_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def parse_exported_timestamp(c: str | Column) -> Column:
    """``dd.MM.yyyy HH:mm:ss`` as a wall-clock timestamp; impossible dates and other shapes are null."""
    c = _col(c)
    day, month, year, hour, minute = (
        F.regexp_extract(c, EXPORTED_TIME_PATTERN, k).try_cast("int") for k in range(1, 6))
    second = F.regexp_extract(c, EXPORTED_TIME_PATTERN, 6).try_cast("decimal(16,6)")
    return F.when(c.rlike(EXPORTED_TIME_PATTERN), F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def parse_turkish_decimal(c: str | Column, data_type=schemas.MONEY) -> Column:
    """``1.234,50`` style text rounded half away from zero to cents."""
    c = _col(c)
    return F.when(c.rlike(TURKISH_NUMBER_PATTERN), F.translate(c, ",.", ".").try_cast(data_type))


def parse_dot_decimal(c: str | Column, data_type=schemas.MONEY) -> Column:
    """``1,234.50`` or ``1234.50`` rounded half away from zero to cents; text without a dot is null."""
    c = _col(c)
    return F.when(c.rlike(DOT_DECIMAL_PATTERN), F.translate(c, ",", "").try_cast(data_type))


def parse_any_decimal(c: str | Column, data_type=schemas.MONEY) -> Column:
    """Turkish style, or dot-decimal where the text can't be Turkish: ``1.234`` stays 1234."""
    c = _col(c)
    return F.when(c.rlike(TURKISH_NUMBER_PATTERN), parse_turkish_decimal(c, data_type)).otherwise(
        parse_dot_decimal(c, data_type))


def coerce_timestamp(c: str | Column) -> Column:
    """A value as a wall-clock timestamp: typed values pass, ISO text parses, anything else is null."""
    return _col(c).try_cast("timestamp_ntz")


def coerce_whole_number(c: str | Column, data_type: str = "bigint") -> Column:
    """A whole number; fractional, non-numeric or out-of-range values become null."""
    value = _col(c).try_cast("decimal(38,18)")
    return F.when(value == F.floor(value), value.try_cast(data_type))


def coerce_money(c: str | Column, data_type=schemas.MONEY) -> Column:
    """A number rounded half away from zero to cents; non-numeric values become null."""
    return F.round(_col(c).try_cast("decimal(38,18)"), 2).try_cast(data_type)
