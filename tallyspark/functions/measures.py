"""Business measures: variance, achievement and flag rules, computed exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values of a free-text on-time flag that count as on time; anything else,
# NULL included, counts as late.
ONTIME_TRUE = ("Y", "true", "True", "1")


def parse_flag(col: Column, truthy: Sequence[str] = ONTIME_TRUE) -> Column:
    """1 when the text is exactly one of ``truthy``, else 0 (NULL included)."""
    return F.when(col.isin(*truthy), F.lit(1)).otherwise(F.lit(0))


def target_variance(actual: Column, target: Column,
                    dtype: T.DecimalType = T.DecimalType(30, 2)) -> Column:
    """Signed ``actual - target`` (target 0 when missing), rounded to 2 places."""
    return F.round(actual - F.coalesce(target, F.lit(0)), 2).cast(dtype)


def exact_round_ratio(num: Column, den: Column, scale: int,
                      dtype: T.DecimalType) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    Decimal division keeps a limited number of places, so rounding its
    result again can go wrong at a half (6.24999996 would give 6.3).  The
    estimate is checked against the bounds of its rounding interval with
    exact decimal products and moved one step when it is off.  NULL when
    ``den`` is 0 or NULL.
    """
    step = F.lit(10 ** -scale).cast(T.DecimalType(scale + 1, scale))
    half = F.lit(5 * 10 ** -(scale + 1)).cast(T.DecimalType(scale + 2, scale + 1))
    n = F.abs(num)
    d = F.abs(den)
    est = F.abs(F.round(F.try_divide(num, den), scale)).cast(dtype)
    low = (est - half) * d
    high = (est + half) * d
    fixed = (F.when(n < low, est - step)
              .when(n >= high, est + step)
              .otherwise(est))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (fixed != 0), -fixed).otherwise(fixed)
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast(dtype)) \
            .otherwise(signed.cast(dtype))


def achievement_pct(actual: Column, target: Column,
                    dtype: T.DecimalType = T.DecimalType(12, 1)) -> Column:
    """``100 * actual / target`` to 1 place, half away from zero; NULL for 0 or NULL."""
    hundred = F.lit(100).cast(T.DecimalType(3, 0))
    return exact_round_ratio(actual * hundred, target, 1, dtype)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when either is NULL or ``den`` is 0."""
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def mean(col: Column) -> Column:
    """Plain mean of the non-NULL values as a double (sum over count)."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))
