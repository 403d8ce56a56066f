"""Maintained facts equal a full build, whatever the order in which lines arrive."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skucast.plans.facts import SalesFacts
from skucast.plans.incremental import MaintainedFacts, changed_weeks
from skucast.sources.tables import ORDER_LINE_ITEMS, PRODUCT_CATEGORIES


def same(left, right, keys):
    columns = right.columns
    a, b = (df.select(*columns).orderBy(*keys).collect() for df in (left, right))
    assert len(a) == len(b) > 0
    for x, y in zip(a, b):
        assert [pytest.approx(v) if isinstance(v, float) else v for v in x] == list(y)


def test_batches_in_any_order_give_the_full_build(spark, small_dir, scratch):
    full = SalesFacts(spark, small_dir)
    raw, others = full.source("order_line_items"), (full.source("product_categories"), full.stockouts)
    stored = MaintainedFacts(spark, scratch, part_ids=500)
    batch = F.pmod(F.xxhash64("line_item_id", "last_updated_at", "net_qty"), F.lit(3))
    for k in range(3):
        stored.refresh(raw.filter(batch == k), *others)
    for _ in range(2):
        same(stored.table("labels"), full.labels, ["sku"])
        same(stored.table("daily_facts"), full.daily_table, ["sku", "sales_date"])
        same(stored.table("weekly_facts"), full.weekly_table, ["sku", "week_start"])
        assert stored.refresh(raw, *others).count() == 0


@pytest.fixture
def lines(spark):
    """Lines made up for the test: (id, day of January, SKU, title, units, cancelled, day of the update)."""
    def make(*rows):
        jan = dt.datetime(2025, 1, 1)
        values = [dict(zip(ORDER_LINE_ITEMS.names, [None] * 99)) | {
            "line_item_id": i, "order_date": jan.date() + dt.timedelta(day - 1), "sku": sku, "product_title": title, "customer_name": "Shop",
            "net_qty": units, "cancel_at": jan if cancelled else None, "last_updated_at": jan + dt.timedelta(updated)}
            for i, day, sku, title, units, cancelled, updated in rows]
        return spark.createDataFrame([[v[c] for c in ORDER_LINE_ITEMS.names] for v in values], ORDER_LINE_ITEMS)
    return make


def test_a_cancelled_latest_line_gives_the_label_back(spark, lines, scratch):
    others = (spark.createDataFrame([("a", "X", "PODS"), ("b", "X", "PODS")], PRODUCT_CATEGORIES),
              spark.createDataFrame([], "sku string, inventory_date date"))
    stored = MaintainedFacts(spark, scratch)

    def state():
        labels = {r.sku: r.sku_description for r in stored.table("labels").collect()}
        sold = {(r.sku, r.sales_date.day): r.net_qty_raw for r in stored.table("daily_facts").filter("net_qty_raw <> 0").collect()}
        return labels, sold

    stored.refresh(lines((1, 6, "a", "old", 5, False, 10), (2, 9, "a", "new", 3, False, 10), (3, 19, "b", "b", 1, False, 19)), *others)
    assert state() == ({"a": "NEW", "b": "B"}, {("a", 6): 5, ("a", 9): 3, ("b", 19): 1})
    # Cancelled, and an older version of line 1 that arrives late.
    changed = stored.refresh(lines((2, 9, "a", "new", 3, True, 20), (1, 6, "a", "late", 50, False, 9)), *others)
    assert state() == ({"a": "OLD", "b": "B"}, {("a", 6): 5, ("b", 19): 1})
    assert [tuple(r) for r in changed.collect()] == [("a", dt.date(2025, 1, 6), 8, 5, 8.0, 5.0, "sales")]
    # Line 1 moves to another SKU and day; "a" has no line left.
    stored.refresh(lines((1, 7, "b", "moved", 4, False, 21)), *others)
    assert state() == ({"b": "B"}, {("b", 7): 4, ("b", 19): 1})


def test_weeks_differ_by_sales_or_by_reconstruction(spark):
    monday, schema = dt.date(2025, 1, 6), "sku string, week_start date, net_qty_raw long, net_qty_unconstrained double"
    before = spark.createDataFrame([("same", monday, 1, 1.0), ("moved", monday, 1, 1.0), ("gone", monday, 1, 1.0)], schema)
    after = spark.createDataFrame([("same", monday, 1, 1.0005), ("moved", monday, 1, 2.0), ("new", monday, 0, 0.0),
                                   ("later", monday + dt.timedelta(7), 1, 1.0)], schema)
    found = {r.sku: (r.old_qty_raw, r.new_qty_raw, r.cause) for r in changed_weeks(before, after, None).collect()}
    assert found == {"moved": (1, 1, "reconstruction"), "gone": (1, None, "sales"), "new": (None, 0, "sales")}
