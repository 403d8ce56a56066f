"""Streams read order lines in shuffled batches, stop, restart, and end equal to the batch jobs."""

import pyarrow.parquet as pq
import numpy as np
from skucast.plans.facts import SalesFacts
from skucast.streaming import sku_labels as SL


def _split_lines(src_dir, out_dir, parts=6, keep=None):
    """Write the order lines as ``parts`` shuffled files; only the first ``keep`` now."""
    table = pq.read_table(f"{src_dir}/order_line_items.parquet")
    order = np.random.default_rng(11).permutation(table.num_rows)
    for i, chunk in enumerate(np.array_split(order, parts)):
        if keep is None or i < keep:
            pq.write_table(table.take(chunk), f"{out_dir}/part-{i:03d}.parquet")


def _land_rest(src_dir, out_dir, parts=6, keep=3):
    table = pq.read_table(f"{src_dir}/order_line_items.parquet")
    order = np.random.default_rng(11).permutation(table.num_rows)
    for i, chunk in enumerate(np.array_split(order, parts)):
        if i >= keep:
            pq.write_table(table.take(chunk), f"{out_dir}/part-{i:03d}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_label_stream_restart(spark, small_dir, scratch):
    lines_dir = f"{scratch}/lines"
    import os
    os.makedirs(lines_dir)
    _split_lines(small_dir, lines_dir, keep=3)
    facts = SalesFacts(spark, small_dir)
    args = (spark, lines_dir, facts.source("product_categories"), f"{scratch}/versions", f"{scratch}/labels",
            f"{scratch}/ckpt")
    q = SL.start_label_stream(*args, max_files_per_trigger=4, available_now=False)
    q.processAllAvailable()
    q.stop()
    _land_rest(small_dir, lines_dir)
    q = SL.start_label_stream(*args, max_files_per_trigger=1)
    q.awaitTermination()
    assert _rows(SL.read_labels(spark, f"{scratch}/labels")) == _rows(facts.labels)


def test_label_stream_retracts_a_re_delivered_top_line(spark, scratch):
    import datetime as dt
    import os

    from skucast.sources.tables import ORDER_LINE_ITEMS

    # Order lines made up for the test: line 1 is SKU A's latest line until it is
    # re-delivered with zero units, which excludes it; the label falls back to line 2.
    def line(i, day, title, qty, updated):
        return (i, 1, dt.date(2025, 1, day), "A", title, "Mint", "Shop", qty, None, None,
                dt.datetime(2025, 1, updated))

    lines_dir = f"{scratch}/lines"
    os.makedirs(lines_dir)
    first = spark.createDataFrame([line(1, 9, "New kit", 5, 10), line(2, 3, "Old kit", 4, 4)], ORDER_LINE_ITEMS)
    pq.write_table(first.toArrow(), f"{lines_dir}/part-000.parquet")
    cats = spark.createDataFrame([("A", "Acme", "PODS")], "sku string, brand string, category_formatted string")
    args = (spark, lines_dir, cats, f"{scratch}/versions", f"{scratch}/labels", f"{scratch}/ckpt")
    q = SL.start_label_stream(*args)
    q.awaitTermination()
    assert SL.read_labels(spark, f"{scratch}/labels").collect()[0].sku_description == "NEW KIT_MINT"
    second = spark.createDataFrame([line(1, 9, "New kit", 0, 12)], ORDER_LINE_ITEMS)
    pq.write_table(second.toArrow(), f"{lines_dir}/part-001.parquet")
    q = SL.start_label_stream(*args)
    q.awaitTermination()
    assert SL.read_labels(spark, f"{scratch}/labels").collect()[0].sku_description == "OLD KIT_MINT"
