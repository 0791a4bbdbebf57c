"""Money arithmetic in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimflow import schemas

# Beyond these magnitudes the whole-cent arithmetic could overflow a long.
_MAX_CENTS = 10**18
_MAX_UNITS = 4 * 10**18


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_price(amount: str | Column = "sales_amount", units: str | Column = "units_sold") -> Column:
    """Amount per unit rounded half away from zero to cents; null for zero or null units.

    Exact in whole cents on longs: round(|c| / |u|) = floor((2|c| + |u|) / 2|u|) for
    c cents and u units, with the sign of c * u. Values too large for a long take
    the decimal quotient (38 digits, 22 after the point) instead.
    """
    amount, units = _col(amount), _col(units)
    cents = (amount * 100).try_cast("bigint")
    rounded = F.call_function(
        "div", F.abs(cents) * 2 + F.abs(units), F.abs(units) * 2) * (F.signum(cents) * F.signum(units)).cast("bigint")
    exact = rounded.cast("decimal(18,0)") * F.lit(0.01).cast("decimal(3,2)")
    in_range = (F.abs(cents) < _MAX_CENTS) & (F.abs(units) < _MAX_UNITS)
    wide = F.round(F.try_divide(amount, units.cast("decimal(20,0)")), 2)
    value = F.when(units == 0, F.lit(None)).when(in_range, exact).otherwise(wide)
    return value.try_cast(schemas.PRICE)
