"""Fragments for the plain-SQL statements of the reports (DuckDB dialect).

DuckDB divides decimals in floating point, so the exactly rounded mean is
written in integer arithmetic on hundredths: with ``s`` the sum in
hundredths and ``n`` the count, ``sign(s) * ((2|s| + n) // 2n)`` rounds
half away from zero.
"""

from __future__ import annotations


def rmean(x: str) -> str:
    """Exact mean of non-NULL ``x`` rounded half away from zero to 2 places."""
    s = f"CAST(sum({x}) * 100 AS HUGEINT)"
    n = f"NULLIF(count({x}), 0)"
    return f"(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE) / 100)"


def mean(x: str) -> str:
    """Unrounded mean of non-NULL ``x`` as DOUBLE."""
    return f"(CAST(sum({x}) AS DOUBLE) / NULLIF(count({x}), 0))"


def gid(*keys: str) -> str:
    """``GROUPING`` bits of the keys as INTEGER, first key most significant."""
    return f"CAST(GROUPING({', '.join(keys)}) AS INTEGER)"


#: Distinct requests and feedback, as the reports read them.
REQUESTS = "(SELECT DISTINCT * FROM property_requests)"
FEEDBACK = "(SELECT DISTINCT * FROM request_feedback)"
