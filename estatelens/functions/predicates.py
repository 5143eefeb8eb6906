"""Row predicates and derived keys used by several reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that is an unsigned decimal number ("12", "12.5", not ".5"); anchored at
#: both ends with \z so a trailing newline does not pass.
UNSIGNED_DECIMAL = r"^\d+(\.\d+)?\z"


def valid_budget(c: "str | Column" = "max_budget") -> Column:
    """The numeric-budget guard: a non-NULL budget of at least zero.

    On text input use :func:`valid_budget_text`; on typed input the guard is
    a comparison (NULL fails it).
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c >= F.lit(Decimal("0")))


def valid_budget_text(c: "str | Column") -> Column:
    """The same guard over untyped text: it must be an unsigned number."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & c.rlike(UNSIGNED_DECIMAL)


def as_of_date(as_of: "dt.date | str | None") -> Column:
    """The reference date of a recency filter; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def within_days(c: "str | Column", days: int, as_of: "dt.date | str | None" = None) -> Column:
    """``c >= as_of - days``: inclusive cutoff, no upper bound, NULL excluded."""
    c = F.col(c) if isinstance(c, str) else c
    return c >= F.date_sub(as_of_date(as_of), days)


def bracket(
    c: "str | Column",
    cuts: Sequence["int | float | Decimal"],
    labels: Sequence[str],
) -> Column:
    """Label of the half-open bracket ``[cuts[i-1], cuts[i])`` holding ``c``.

    ``labels`` has one more entry than ``cuts``; the last label takes values
    from the highest cut up.  NULL input gives NULL.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cuts")
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for cut, label in zip(cuts, labels):
        cond = c < F.lit(Decimal(str(cut)))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.when(c.isNotNull(), labels[-1])
    return expr


def month_label(c: "str | Column") -> Column:
    """``yyyy-MM`` text of a date; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM")
