"""Order lines are compared in tasks of bounded size, and collapsed once for all facts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skucast.config import BusinessRules
from skucast.operators import orders as O
from skucast.plans import facts as facts_jobs
from skucast.plans import incremental
from skucast.plans.facts import SalesFacts, normalize_order_lines, pack_sizes
from skucast.sources.tables import ORDER_LINE_ITEMS, PRODUCT_CATEGORIES


@pytest.fixture
def lines(spark):
    made_up = {"line_item_id": F.col("id"), "order_date": F.lit(dt.date(2025, 1, 6)), "sku": F.lit("20417-006"), "net_qty": F.lit(2)}
    return spark.range(1000).select(*[made_up.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ORDER_LINE_ITEMS.fields])


def test_more_lines_get_more_tasks(lines, monkeypatch):
    monkeypatch.setattr(O, "LINES_PER_TASK", 50, raising=False)
    latest = O.normalize_orders(lines.unionByName(lines), BusinessRules())
    assert latest.rdd.getNumPartitions() == 40 and latest.count() == 1000


def test_tasks_with_many_lines_are_not_merged(lines, monkeypatch):
    monkeypatch.setattr(O, "LINES_PER_TASK", 400)
    per_task = O.normalize_orders(lines, BusinessRules()).groupBy(F.spark_partition_id()).count()
    assert per_task.agg(F.max("count")).first()[0] <= 400


def test_labels_and_daily_facts_share_one_pass_of_the_lines(spark, small_dir, capsys):
    facts = SalesFacts(spark, small_dir)
    facts.daily_of_days(facts.labels_of_days()).explain()
    assert "line_item_id" not in capsys.readouterr().out
    for stored, whole in ((facts.labels_table, facts.labels), (facts.daily_table, facts.daily)):
        assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty() and not stored.isEmpty()


@pytest.mark.parametrize("job", [normalize_order_lines, pack_sizes])
def test_jobs_deal_out_many_lines(spark, lines, scratch, monkeypatch, capsys, job):
    monkeypatch.setattr(O, "LINES_PER_TASK", 50, raising=False)
    lines.write.parquet(f"{scratch}/order_line_items.parquet")
    job(spark, scratch).explain()
    plan = capsys.readouterr().out
    assert any("line_item_id" in step and ", 20)" in step for step in plan.splitlines() if "Exchange hashpartitioning" in step)


def test_days_are_summed_without_the_columns_of_the_exclusions(spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr(facts_jobs, "put_down", lambda df, name: df)
    SalesFacts(spark, small_dir).sku_days.explain()
    keys = [step for step in capsys.readouterr().out.splitlines() if "SortAggregate" in step and "order_date" in step.split("functions")[0]]
    assert keys and not any("customer_name" in step for step in keys)


def test_a_refresh_does_not_checkpoint_the_lines(spark, lines, scratch, monkeypatch):
    cut, checkpoint = [], incremental.materialize
    monkeypatch.setattr(incremental, "materialize", lambda df: cut.append(df.columns) or checkpoint(df))
    stored = incremental.MaintainedFacts(spark, scratch)
    stored.refresh(lines, spark.createDataFrame([], PRODUCT_CATEGORIES), spark.createDataFrame([], "sku string, inventory_date date"))
    assert stored.version == 1 and not any("line_item_id" in columns for columns in cut)
