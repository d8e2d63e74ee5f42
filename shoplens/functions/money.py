"""Money and ratio expressions.

Money stays DECIMAL(18,2) end to end so that sums do not depend on how rows
are partitioned. Every rounding is half up (ties away from zero); ratios of
counts use exact integer arithmetic and become double only at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.schemas import MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c) -> Column:
    """Sum of a money column, kept at two decimals."""
    return F.sum(_col(c)).cast(MONEY)


def avg_money(total, count) -> Column:
    """``total / count`` rounded half up to cents; null when count is 0 or null."""
    cents = (_col(total).cast("decimal(34,2)") * F.lit(100)).cast("decimal(36,0)")
    n = _col(count).cast("decimal(20,0)")
    return F.when(n > 0, (_whole_quotient(cents, n) / F.lit(100)).cast(MONEY))


def _whole_quotient(a: Column, b: Column) -> Column:
    """``a / b`` for whole numbers, rounded half up to a whole decimal, by integer division alone."""
    whole = F.call_function("div", F.abs(a) * F.lit(2) + F.abs(b), F.abs(b) * F.lit(2)).cast("decimal(20,0)")
    return F.when(F.signum(a) * F.signum(b) < 0, -whole).otherwise(whole)


def _rounded_quotient(a: Column, b: Column, places: int) -> Column:
    """``a / b`` for whole numbers, rounded half up to ``places`` decimals, exactly."""
    scale = 10**places
    whole = _whole_quotient(a.cast("decimal(30,0)") * F.lit(scale), b.cast("decimal(30,0)"))
    return F.when(b != 0, whole.cast("double") / F.lit(float(scale)))


def ratio_half_up(num, den, places: int) -> Column:
    """``num / den`` for counts, rounded half up to ``places`` decimals, as double."""
    return _rounded_quotient(_col(num).cast("long"), _col(den).cast("long"), places)


def percent(num, den, places: int) -> Column:
    """``num / den * 100`` for counts, rounded half up to ``places`` decimals."""
    return _rounded_quotient(_col(num).cast("long") * F.lit(100), _col(den).cast("long"), places)


def money_percent(num, den, places: int) -> Column:
    """``num / den * 100`` for money, rounded half up to ``places`` decimals."""
    a = (_col(num) * F.lit(100)).cast("decimal(38,0)")
    b = (_col(den) * F.lit(100)).cast("decimal(38,0)")
    return _rounded_quotient(a * F.lit(100), b, places)


def round_half_up(value, places: int) -> Column:
    """Round a double or decimal half up and return a double."""
    return F.round(_col(value).cast("decimal(38,10)"), places).cast("double")


def short_label(text, width: int) -> Column:
    """Text cut to ``width`` characters plus ``...`` when longer, for chart labels."""
    t = _col(text)
    return F.when(F.length(t) > width, F.concat(F.substring(t, 1, width), F.lit("..."))).otherwise(t)
