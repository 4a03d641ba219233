"""Numbers: locale-formatted text, rounding and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.schema import MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delocalize(text) -> Column:
    """``1.234,50`` -> ``1234.50``: drop thousands dots, decimal comma to dot."""
    return F.translate(_col(text), ",.", ".")


def locale_decimal(text, dtype: T.DataType = MONEY) -> Column:
    """Parse a locale-formatted amount; empty or non-numeric text gives NULL."""
    return delocalize(text).try_cast(dtype)


def locale_long(text) -> Column:
    """Parse a locale-formatted integer; empty or non-integer text gives NULL."""
    return delocalize(text).try_cast(T.LongType())


def to_double(c) -> Column:
    """Cast to double, turning NaN into NULL."""
    d = _col(c).cast(T.DoubleType())
    return F.when(~F.isnan(d), d)


def round_half_away(c, digits: int = 2) -> Column:
    """Round a double half away from zero, on the scaled value.

    Scaling first (``round(x * 100) / 100``) rounds the value as stored in
    binary, so ``1.005`` gives ``1.0``: the usual result of SQL engines that
    round doubles, where rounding the shortest decimal text would give 1.01.
    """
    scale = float(10**digits)
    return F.round(_col(c).cast(T.DoubleType()) * F.lit(scale)) / F.lit(scale)


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as doubles; NULL for a zero or NULL divisor."""
    return F.try_divide(_col(numerator).cast(T.DoubleType()), _col(denominator).cast(T.DoubleType()))


def positive_ratio(numerator, denominator, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` when the denominator is positive, else NULL."""
    d = _col(denominator)
    value = _col(numerator).cast(T.DoubleType()) / d.cast(T.DoubleType())
    if scale != 1.0:
        value = value * F.lit(scale)
    return F.when(d > 0, value)
