"""Hand-written rows in the shape of the source tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from estatelens.sources.schemas import TABLE_SCHEMAS
from estatelens.sources.tables import Tables


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def tables(spark, **rows) -> Tables:
    """Tables made of the given rows; unlisted tables are empty."""
    frames = {
        name: spark.createDataFrame(rows.get(name, []), TABLE_SCHEMAS[name])
        for name in TABLE_SCHEMAS
    }
    return Tables(spark, frames=frames)


def request(request_id, customer_id=1, date="2025-01-01", ptype="House", budget=100000,
            surface=60, city="Oslo", status="Open"):
    return (request_id, customer_id, day(date) if date else None, ptype,
            D(budget) if budget is not None else None, surface, city, status)


def customer(cid, name="Ann", city="Oslo", country="NO", email=None, registered="2024-01-01"):
    return (cid, f"C{cid:05d}", name, email, None, day(registered) if registered else None, country, city)


def feedback(fid, request_id, rating=4, date="2025-01-05", comments="ok"):
    return (fid, request_id, day(date) if date else None, rating, comments)
