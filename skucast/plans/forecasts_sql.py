"""Reference SQL (DuckDB dialect) for the stored-forecast training, scoring and evaluation steps.

Built on the facts expressions; the landed vintages are the table
``forecast_vintages``.  Run date 2025-12-18, evaluation holdout 10, production
holdout 0, horizon 10.
"""

from skucast.plans.facts_sql import FACTS_CTES

# Spark-compatible rounding of a double: shortest decimal text, then half away from zero.
def _round(expr: str, places: int) -> str:
    return f"round(cast(cast({expr} as varchar) as decimal(38, 12)), {places})::double"


FORECAST_CTES = FACTS_CTES + f"""
, max_week as (select max(week_start) as mw from weekly)
, train_h as (
    select w.*, h.h from weekly w, max_week m, (values (0), (10)) h(h)
    where w.has_min_history and w.is_active and w.week_start <= m.mw - 7 * h.h
)
, train as (
    select t.*, e.train_end_week from train_h t
    join (select h, max(week_start) as train_end_week from train_h group by h) e on t.h = e.h
)
, naive_stats as (
    select h, sku, train_end_week,
        coalesce(avg(net_qty_unconstrained) filter (where week_start > train_end_week - 28), 0) as m,
        coalesce(stddev_samp(net_qty_unconstrained) filter (where week_start > train_end_week - 28), 0) as s
    from train group by 1, 2, 3
)
, naive as (
    select h, 'naive_4wk_avg' as model_name, sku, cast(train_end_week + cast(7 * k as integer) as date) as forecast_week_start,
        m as forecast_value, greatest(m - 1.645 * s, 0) as lower_bound, m + 1.645 * s as upper_bound,
        0.9 as confidence_level, date '2025-12-18' as forecast_run_date, train_end_week
    from naive_stats, range(1, 11) r(k)
)
, unioned as (
    select h, model_name, sku, forecast_week_start, forecast_value, lower_bound, upper_bound, confidence_level,
        forecast_run_date, train_end_week from naive
    union all
    select h.h, model_name, sku, forecast_week_start, forecast_value, lower_bound, upper_bound, confidence_level,
        forecast_run_date, train_end_week from forecast_vintages, (values (0), (10)) h(h)
)
, caps as (select sku, 3 * max(winsor_ref_p75) as cap from weekly group by 1)
, capped as (
    select u.h, u.model_name, u.sku, u.forecast_week_start,
        case when u.forecast_value is null then null
             when c.cap is not null then greatest(least(u.forecast_value, c.cap), 0)
             else greatest(u.forecast_value, 0) end as forecast_value,
        u.lower_bound, u.upper_bound, u.confidence_level, u.forecast_run_date, u.train_end_week
    from unioned u left join caps c on u.sku = c.sku
)
, latest as (
    select c.* from capped c
    join (select h, model_name, max(forecast_run_date) as d from capped group by 1, 2) n
      on c.h = n.h and c.model_name = n.model_name and c.forecast_run_date = n.d
)
, scored as (
    select l.model_name, l.sku, w.week_start, w.net_qty_unconstrained as actual, w.net_qty_raw as actual_raw,
        w.low_stock_days, l.forecast_value as predicted, l.lower_bound, l.upper_bound, l.train_end_week,
        date_diff('day', l.train_end_week, w.week_start) <= 70 as in_order_window,
        l.forecast_value - w.net_qty_unconstrained as err,
        abs(l.forecast_value - w.net_qty_unconstrained) as abs_err,
        case when w.net_qty_unconstrained <> 0
             then abs(l.forecast_value - w.net_qty_unconstrained) / w.net_qty_unconstrained end as ape,
        l.lower_bound <= w.net_qty_unconstrained and w.net_qty_unconstrained <= l.upper_bound as in_interval,
        case when l.forecast_value <> 0 then (l.upper_bound - l.lower_bound) / l.forecast_value end
            as rel_interval_width,
        case when w.net_qty_unconstrained > 0
             then abs(l.forecast_value - w.net_qty_unconstrained) / w.net_qty_unconstrained > 0.5
             else l.forecast_value >= 5 end as is_extreme_week
    from latest l join weekly w on l.sku = w.sku and l.forecast_week_start = w.week_start
    where l.h = 10 and w.low_stock_days <= 3
)
, evaluation as (
    select model_name, sku, count(*) as n_weeks_scored,
        count(*) filter (where is_extreme_week) as n_extreme_weeks,
        (count(*) filter (where is_extreme_week)) / count(*) as extreme_week_rate,
        coalesce(sum(actual) filter (where in_order_window), 0) as total_actual,
        coalesce(sum(predicted) filter (where in_order_window), 0) as total_forecast,
        case when coalesce(sum(actual) filter (where in_order_window), 0) <> 0 then
            abs(coalesce(sum(predicted) filter (where in_order_window), 0)
                - coalesce(sum(actual) filter (where in_order_window), 0))
            / coalesce(sum(actual) filter (where in_order_window), 0) end as total_abs_pct_err,
        (count(*) filter (where in_interval)) / count(*) as coverage_rate,
        list_sort(list(rel_interval_width) filter (where rel_interval_width is not null))[
            cast(ceil(count(rel_interval_width) / 2) as bigint)] as median_rel_interval_width,
        case when sum(actual) <> 0 then sum(abs_err) / sum(actual) end as wape,
        avg(abs_err) as mae, sqrt(avg(err * err)) as rmse,
        avg(abs_err / actual) filter (where actual > 0) as mape
    from scored group by 1, 2
)
, context as (
    select sku, min(sales_date) as first_sale_date, count(*) filter (where is_low_stock) as n_oos_days_total
    from daily group by 1
)
"""

TRAINING_ROWS_SQL = FORECAST_CTES + "select * exclude (h) from train where h = 10"
NAIVE_FORECAST_SQL = FORECAST_CTES + "select * exclude (h) from naive where h = 10"
UNION_FORECASTS_SQL = FORECAST_CTES + "select * exclude (h) from unioned where h = 10"
CAPPED_FORECASTS_SQL = FORECAST_CTES + "select * exclude (h) from capped where h = 10"
LATEST_FORECAST_VINTAGE_SQL = FORECAST_CTES + "select * exclude (h) from latest where h = 10"
SCORE_FORECAST_WEEKS_SQL = FORECAST_CTES + "select * from scored"
MODEL_EVALUATION_SQL = FORECAST_CTES + "select * from evaluation"
SKU_CONTEXT_SQL = FORECAST_CTES + "select * from context"
NAIVE_PRODUCTION_DEMAND_SQL = FORECAST_CTES + f"""
, naive0 as (
    select n.sku, n.forecast_week_start, n.train_end_week, n.forecast_run_date,
        case when c.cap is not null then greatest(least(n.forecast_value, c.cap), 0)
             else greatest(n.forecast_value, 0) end as forecast_value
    from naive n left join caps c on n.sku = c.sku where n.h = 0
)
select sku, 'naive_4wk_avg' as selected_model, true as is_fallback_model, forecast_run_date,
    min(forecast_week_start) as window_start_week, max(forecast_week_start) as window_end_week,
    count(*) as n_forecast_weeks, {_round('sum(forecast_value)', 1)} as forecast_total_qty
from naive0 where date_diff('day', train_end_week, forecast_week_start) <= 70
group by sku, forecast_run_date
"""
CHECK_MONDAY_WEEKS_SQL = FACTS_CTES + """
select 'weekly' as table_name, 'week_start' as column_name, week_start as week_date, count(*) as n_rows
from weekly where isodow(week_start) <> 1 group by 3
union all
select 'forecast_vintages', 'forecast_week_start', forecast_week_start, count(*)
from forecast_vintages where isodow(forecast_week_start) <> 1 group by 3
union all
select 'forecast_vintages', 'train_end_week', train_end_week, count(*)
from forecast_vintages where isodow(train_end_week) <> 1 group by 3
"""


# Holdout sweep: the same chain with holdouts 8..15, every step keyed by the holdout.
_SWEEP_VALUES = ", ".join(f"({h})" for h in range(8, 16))
SWEEP_CTES = FORECAST_CTES.replace("(values (0), (10)) h(h)", f"(values {_SWEEP_VALUES}) h(h)") + """
, sweep_scored as (
    select l.h, l.model_name, l.sku, w.week_start, w.net_qty_unconstrained as actual, l.forecast_value as predicted,
        l.lower_bound, l.upper_bound,
        date_diff('day', l.train_end_week, w.week_start) <= 70 as in_order_window,
        l.forecast_value - w.net_qty_unconstrained as err,
        abs(l.forecast_value - w.net_qty_unconstrained) as abs_err,
        l.lower_bound <= w.net_qty_unconstrained and w.net_qty_unconstrained <= l.upper_bound as in_interval,
        case when l.forecast_value <> 0 then (l.upper_bound - l.lower_bound) / l.forecast_value end
            as rel_interval_width,
        case when w.net_qty_unconstrained > 0
             then abs(l.forecast_value - w.net_qty_unconstrained) / w.net_qty_unconstrained > 0.5
             else l.forecast_value >= 5 end as is_extreme_week
    from latest l join weekly w on l.sku = w.sku and l.forecast_week_start = w.week_start
    where w.low_stock_days <= 3
)
, sweep_eval as (
    select h as holdout_weeks, date '2025-12-18' as sweep_run_date, model_name, sku, count(*) as n_weeks_scored,
        count(*) filter (where is_extreme_week) as n_extreme_weeks,
        (count(*) filter (where is_extreme_week)) / count(*) as extreme_week_rate,
        coalesce(sum(actual) filter (where in_order_window), 0) as total_actual,
        coalesce(sum(predicted) filter (where in_order_window), 0) as total_forecast,
        case when coalesce(sum(actual) filter (where in_order_window), 0) <> 0 then
            abs(coalesce(sum(predicted) filter (where in_order_window), 0)
                - coalesce(sum(actual) filter (where in_order_window), 0))
            / coalesce(sum(actual) filter (where in_order_window), 0) end as total_abs_pct_err,
        (count(*) filter (where in_interval)) / count(*) as coverage_rate,
        list_sort(list(rel_interval_width) filter (where rel_interval_width is not null))[
            cast(ceil(count(rel_interval_width) / 2) as bigint)] as median_rel_interval_width,
        case when sum(actual) <> 0 then sum(abs_err) / sum(actual) end as wape,
        avg(abs_err) as mae, sqrt(avg(err * err)) as rmse,
        avg(abs_err / actual) filter (where actual > 0) as mape
    from sweep_scored group by h, model_name, sku
)
"""
SWEEP_EVALUATION_SQL = SWEEP_CTES + "select * from sweep_eval"
