"""Money arithmetic.

Amounts are doubles in the tables, but sums and means of doubles drift by fractions of
a cent and then round the wrong way. Aggregates therefore run on exact decimals: a double
is cast through its shortest decimal form (what Spark's cast does), summed exactly, rounded
half away from zero and only then turned back into a double. Sums take the same values
as whole millionths, which add up many times faster and move as two small numbers a group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Six decimals hold every price and amount exactly; 28 digits leave 22 for the integer
# part, and sums widen to 38 digits.
EXACT = DecimalType(28, 6)
# Sums of millionths are kept in two parts, so that neither can overflow.
HALF = 1 << 32


def exact(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(EXACT)


def round_half_up(c: Column, digits: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(c, digits).cast("double")


def _millionths(c: Column | str) -> tuple[Column, Column]:
    """``exact(c)`` of a double in millionths, as ``high * HALF + low``.

    A whole number below 10^15 that gives the double back when divided by a million is its
    shortest decimal form. All other values go through the decimal."""
    value = F.col(c) if isinstance(c, str) else c
    near = F.rint(value * 1e6)
    short = (F.abs(near) < 1e15) & (near / 1e6 == value)
    whole, decimal = near.cast("bigint"), (exact(value) * 1_000_000).cast("decimal(28,0)")
    half = F.lit(HALF).cast("decimal(10,0)")
    return (F.when(short, F.shiftright(whole, 32)).otherwise(F.call_function("div", decimal, half)),
            F.when(short, whole.bitwiseAND(HALF - 1)).otherwise((decimal % half).cast("bigint")))


def exact_sum(c: Column | str) -> Column:
    """The sum of ``exact(c)`` over a column of doubles."""
    high, low = (F.sum(part).cast("decimal(20,0)") for part in _millionths(c))
    return ((high * F.lit(HALF).cast("decimal(10,0)") + low) * F.lit("0.000001").cast("decimal(6,6)")).cast("decimal(38,6)")


def r2_sum(c: Column | str) -> Column:
    return round_half_up(exact_sum(c), 2)


def r2_avg(c: Column | str) -> Column:
    return round_half_up(F.try_divide(exact_sum(c).cast("decimal(38,10)"), F.count(c).cast("decimal(20,0)")), 2)


def r2_mean(total: Column, n: Column) -> Column:
    """Mean of ``n`` values with an exact sum, rounded half away from zero.

    Whole numbers are divided, so that no digit is cut before rounding."""
    micros = (F.abs(total) * 1_000_000).cast("decimal(34,0)")
    count = n.cast("decimal(20,0)")
    cents = F.call_function("div", 2 * micros + 10_000 * count, 20_000 * count)
    return F.when(n > 0, F.sign(total) * cents / 100)


def r2(c: Column) -> Column:
    """Round a double to cents, half away from zero, on its shortest decimal form."""
    return F.round(c, 2)
