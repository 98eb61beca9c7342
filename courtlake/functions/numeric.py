"""Rounding and division helpers.

Two kinds of rounding appear in the published numbers:

* Means and ratios of counts and of fixed-decimal values (points, minutes at
  one decimal, percentages at three decimals) are exact rationals of integer
  sums (tenths and thousandths for the decimal columns).  They are rounded half
  away from zero with integer arithmetic, so an exact tie always rounds away
  from zero and the result does not depend on partitioning or summation order.
* Formulas over already rounded values (efficiency ratios, per-36 values) and
  square roots are doubles, rounded half away from zero on the double product
  ``x * 10^d``, which is what SQL engines that round a double do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when ``den`` is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_away(x: Column | str, decimals: int) -> Column:
    """Round a double to ``decimals`` places, ties away from zero.

    ``y = |x| * 10^d`` is split into its integer part and fraction exactly
    (``y - floor(y)`` is exact for doubles), so a product that lands on ``.5``
    always rounds up in magnitude.  Adding ``0.0`` turns ``-0.0`` into ``0.0``.
    """
    x = _col(x)
    scale = float(10**decimals)
    y = F.abs(x) * F.lit(scale)
    whole = F.floor(y)
    up = F.when(y - whole >= F.lit(0.5), whole + F.lit(1)).otherwise(whole)
    return F.signum(x) * up / F.lit(scale) + F.lit(0.0)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``a div b`` for a non-negative long ``a`` and positive long ``b``."""
    return ((a - a % b) / b).cast("long")


def ratio_rounded(num: Column | str, den: Column | str, decimals: int) -> Column:
    """Round the exact rational ``num / den`` half away from zero.

    ``num`` and ``den`` are integer columns.  The result is
    ``sign(num) * floor((2|num|·10^d + den) / (2·den)) / 10^d``, computed with
    integer arithmetic and divided by the power of ten once at the end, so an
    exact tie (a mean of 20.35) always rounds away from zero and the result does
    not depend on summation order.  NULL when ``den`` is zero or NULL, or
    ``num`` is NULL.
    """
    num = _col(num).cast("long")
    den = _col(den).cast("long")
    scale = 10**decimals
    twice = F.abs(num) * F.lit(2 * scale) + den
    q = _floor_div(twice, den * F.lit(2))
    value = F.signum(num.cast("double")) * q.cast("double") / F.lit(float(scale)) + F.lit(0.0)
    return F.when((den > 0) & num.isNotNull(), value)


def tenths(c: Column | str) -> Column:
    """A one-decimal double as an exact count of tenths."""
    return F.round(_col(c) * F.lit(10.0)).cast("long")


def thousandths(c: Column | str) -> Column:
    """A three-decimal double as an exact count of thousandths."""
    return F.round(_col(c) * F.lit(1000.0)).cast("long")


def mean_rounded(total: Column | str, count: Column | str, decimals: int, unit: int = 1) -> Column:
    """Mean of a column from its exact sum, rounded half away from zero.

    ``total`` is the integer sum of the values in ``1/unit`` steps (``unit`` 1
    for counts, 10 for tenths, 1000 for thousandths) and ``count`` the number of
    non-null values; the mean is the exact rational ``total / (unit·count)``.
    NULL when there are no values.
    """
    return ratio_rounded(total, _col(count).cast("long") * F.lit(unit), decimals)


def round_half_even_text(x: Column | str) -> Column:
    """Format a double with one decimal, ties to even on its exact binary value.

    Uses ``format_number`` with a pattern (Java ``DecimalFormat``, no grouping
    separators), which rounds the exact binary value half to even.
    """
    return F.call_function("format_number", _col(x), F.lit("0.0"))
