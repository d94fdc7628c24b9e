"""Builders for small, made-up order tables used by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.schema import VERSIONED_ORDER_SCHEMA


def order(shop, oid, cust=None, created=None, status="paid", total="0.00", code=None, tags=None, site=None,
          items=(), processed=None, updated=None, first_name=None, email=None, phone="p", spent=None,
          address=True, discount_value=None):
    """One order row in the stored schema; ``cust`` None means no customer."""
    created_at = dt.datetime.fromisoformat(created) if created else None
    return (
        shop, oid, oid, created_at,
        dt.datetime.fromisoformat(processed) if processed else created_at,
        status, Decimal(total), Decimal(total), Decimal("0.00"), tags, site,
        None if cust is None else (cust, first_name, email, Decimal(spent) if spent else None),
        (first_name, phone) if address else None,
        [(t, n, q) for t, n, q in items],
        [] if code is None else [(code,)],
        [] if discount_value is None else [(Decimal(discount_value),)],
        dt.datetime.fromisoformat(updated) if updated else created_at,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, VERSIONED_ORDER_SCHEMA)


def six_orders(spark):
    """The six hand-worked orders: two shops, four customers."""
    return frame(spark, [
        order("A", 1, 1, "2021-01-10 10:00:00", "paid", "10.50", "X", "shopee", "https://www.google.com/"),
        order("A", 2, 1, "2021-03-01 23:00:00", "paid", "20.25", "X", None, None),
        order("A", 3, 2, "2021-01-10 12:00:00", "paid", "5.00", "X", "Instagram", "https://www.google.com/"),
        order("A", 4, 3, "2022-03-01 01:00:00", "refunded", "40.00", None, "SHOPEE, instagram", None),
        order("B", 5, 2, "2021-09-02 01:00:00", "paid", "7.00", "Y", "vip", "https://l.instagram.com/?u=x"),
        order("B", 6, 4, "2021-09-02 02:00:00", "pending", "3.00", None, None, "https://www.google.com/"),
    ])
