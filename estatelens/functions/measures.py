"""Aggregate measures with exact decimal semantics.

Report means are the *exact* mean of the non-NULL values rounded half away
from zero to two places.  Spark's ``avg`` of a DECIMAL first rounds to six
places and its ``avg`` of an INT works in doubles, so a mean just below a
half cent could round the wrong way.  Here the sum stays a DECIMAL(22,2) and
is divided by the count as a DECIMAL(20,0), which Spark carries with 18
fractional digits: exact enough for any realistic count (the true mean is at
least 1/(200 n) away from a rounding boundary unless it sits on it).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Name of the marker column that :func:`estatelens.operators.subtotals.subtotals`
#: adds to real input rows; :func:`count_rows` counts it.
ROW_MARK = "_row"


def _col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: "str | Column") -> Column:
    """Exact mean of non-NULL values as DECIMAL(38,18); NULL when there are none.

    Valid for integer columns and decimals with at most two places.
    """
    c = _col(c)
    total = F.sum(c).cast("decimal(22,2)")
    return F.try_divide(total, F.count(c).cast("decimal(20,0)"))


def rounded_mean(c: "str | Column", places: int = 2) -> Column:
    """Exact mean rounded half away from zero, returned as DOUBLE."""
    return F.round(exact_mean(c), places).cast("double")


def plain_mean(c: "str | Column") -> Column:
    """Unrounded mean as DOUBLE: the exact sum, then one division."""
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def mean_above(c: "str | Column", threshold: "int | float | str | Decimal") -> Column:
    """True when the exact mean of non-NULL values is strictly above ``threshold``.

    Compares ``sum > threshold * count`` in decimal arithmetic, so no
    rounding is involved; groups without values give NULL (not kept).
    """
    c = _col(c)
    limit = F.lit(Decimal(str(threshold)))
    return F.sum(c) > limit * F.count(c)


def count_rows() -> Column:
    """Number of input rows of a group built by ``subtotals``.

    Counts the marker column, so the placeholder row that guarantees a grand
    total is never counted.
    """
    return F.count(F.col(ROW_MARK))


def rounded_ratio(total: "str | Column", count: "str | Column", places: int = 2) -> Column:
    """Rounded exact mean from partial sums and counts (pre-aggregated rows).

    ``sum(total) / sum(count)`` with the same decimal arithmetic as
    :func:`rounded_mean`; NULL when the counts add up to zero.
    """
    total, count = _col(total), _col(count)
    exact = F.try_divide(F.sum(total).cast("decimal(22,2)"), F.sum(count).cast("decimal(20,0)"))
    return F.round(exact, places).cast("double")


def total_count(count: "str | Column") -> Column:
    """Sum of partial counts; 0 (not NULL) for a group without rows."""
    return F.coalesce(F.sum(_col(count)), F.lit(0)).cast("bigint")


def row_ratio(total: "str | Column", count: "str | Column", places: int = 2) -> Column:
    """Row-level rounded ``total / count`` of a pre-aggregated row (NULL if 0)."""
    exact = F.try_divide(_col(total).cast("decimal(22,2)"), _col(count).cast("decimal(20,0)"))
    return F.round(exact, places).cast("double")
