"""Reference SQL (DuckDB dialect) for the facts build, used to test the Spark jobs.

Each constant is a complete query over the raw tables registered as views
under their own names.  The Spark jobs are the implementation; these state the
same results in plain SQL.
"""

# Shared common-table expressions: normalized lines through weekly facts.
FACTS_CTES = r"""
with ranked_versions as (
    select *, row_number() over (
        partition by line_item_id
        order by last_updated_at desc, net_qty asc nulls last, order_date, sku, product_title,
                 sku_variant_title, customer_name, unit_price, cancel_at) as rn
    from order_line_items
),
normalized as (
    select line_item_id, order_date,
        case when starts_with(sku, '10990') then '10008' || substr(sku, 6) else sku end as sku,
        replace(product_title, 'ICED COFFEE', 'COLD BREW COFFEE') as product_title,
        replace(sku_variant_title, 'ICED COFFEE', 'COLD BREW COFFEE') as sku_variant_title,
        customer_name, net_qty, cast(unit_price as decimal(38, 9)) as unit_price, cancel_at, last_updated_at
    from ranked_versions where rn = 1
),
clean as (
    select * from normalized
    where cancel_at is null
      and not regexp_matches(lower(coalesce(product_title, 'none')),
                             'excise|tax|fee|custom item|flavour menu|\brma\b|return variance')
      and not ends_with(coalesce(sku, 'none'), '-STH')
      and not starts_with(coalesce(customer_name, 'none'), 'HSE')
      and coalesce(sku, 'none') <> 'none'
      and net_qty is not null and net_qty <> 0
),
demand as (
    select * from clean
    where product_title is not null and customer_name is not null
      and not regexp_matches(lower(product_title), 'variety carton|tester tips|variety stand|marketing')
      and not regexp_matches(lower(customer_name), 'staff purchase|demo account')
),
aliased_categories as (
    select case when starts_with(sku, '10990') then '10008' || substr(sku, 6) else sku end as sku,
           brand, category_formatted
    from product_categories
),
categories as (
    select sku, brand, category_formatted from (
        select *, row_number() over (partition by sku order by brand asc nulls first,
                                     category_formatted asc nulls first) as rn
        from aliased_categories) where rn = 1
),
brand_keys as (
    select sku,
        case when brand is null or category_formatted is null then 'unknown'
             else upper(regexp_replace(
                     regexp_replace(brand, '^LK|\([^)]*\)|\[[^\]]*\]|\)', '', 'g'),
                     '^\s+|\s+$', '', 'g')) || '_' || category_formatted end as brand_category_key
    from categories
),
latest_clean as (
    select * from (
        select *, row_number() over (partition by sku order by order_date desc nulls last,
            last_updated_at desc nulls last, product_title desc nulls last,
            sku_variant_title desc nulls last) as rn
        from clean) where rn = 1
),
labels as (
    select l.sku,
        case when regexp_replace(l.sku_variant_title, '^\s+|\s+$', '', 'g') is null
               or regexp_replace(l.sku_variant_title, '^\s+|\s+$', '', 'g') = ''
             then upper(regexp_replace(l.product_title, '^\s+|\s+$', '', 'g'))
             else upper(regexp_replace(l.product_title, '^\s+|\s+$', '', 'g')) || '_' ||
                  upper(regexp_replace(l.sku_variant_title, '^\s+|\s+$', '', 'g')) end as sku_description,
        coalesce(try_cast(nullif(regexp_extract(l.product_title, '(?i)\(\s*([0-9]+)\s*PCS?/C', 1), '') as bigint), 1)
            as _extracted_unit_conversion,
        coalesce(k.brand_category_key, 'unknown') as brand_category_key,
        l.last_updated_at
    from latest_clean l left join brand_keys k on l.sku = k.sku
),
scoped as (
    select d.* from demand d
    where d.sku in (select sku from labels
                    where upper(regexp_extract(brand_category_key, '^[^_]*_(.*)$', 1))
                          in ('PODS', 'DISPOSABLES', 'DEVICES'))
),
daily_sales as (
    select sku, order_date as sales_date, cast(sum(net_qty) as bigint) as net_qty
    from scoped group by 1, 2
),
calendar as (
    select f.sku, cast(g.d as date) as sales_date
    from (select sku, min(sales_date) as first_date from daily_sales group by 1) f,
         (select max(sales_date) as last_date from daily_sales) m,
         generate_series(f.first_date, m.last_date, interval 1 day) as g(d)
),
daily_raw as (
    select c.sku, c.sales_date, coalesce(s.net_qty, 0) as net_qty_raw
    from calendar c left join daily_sales s on c.sku = s.sku and c.sales_date = s.sales_date
),
stockouts as (
    select case when starts_with(sku, '10990') then '10008' || substr(sku, 6) else sku end as sku,
           snapshot_date as inventory_date, min(inventory_qty) as inv_in_day, min(stock_in_days) as stock_in_days
    from stock_metrics where inventory_qty <= 0 group by 1, 2
),
flagged as (
    select d.sku, d.sales_date, d.net_qty_raw,
        s.sku is not null as is_low_stock,
        d.sales_date < min(d.sales_date) over (partition by d.sku) + 84 as in_launch_window
    from daily_raw d left join stockouts s on d.sku = s.sku and d.sales_date = s.inventory_date
),
daily as (
    select f.sku, f.sales_date, f.net_qty_raw, f.is_low_stock, f.in_launch_window,
        case when f.is_low_stock and not f.in_launch_window then greatest(
            coalesce((select avg(p.net_qty_raw) from flagged p where p.sku = f.sku and not p.is_low_stock
                      and p.sales_date between f.sales_date - 28 and f.sales_date - 1), 0),
            coalesce((select avg(p.net_qty_raw) from flagged p where p.sku = f.sku and not p.is_low_stock
                      and p.sales_date between f.sales_date - 56 and f.sales_date - 1), 0),
            f.net_qty_raw)
        else f.net_qty_raw end :: double as net_qty_unconstrained
    from flagged f
),
complete_weeks as (
    select sku, cast(date_trunc('week', sales_date) as date) as week_start,
        cast(sum(net_qty_raw) as bigint) as net_qty_raw,
        sum(net_qty_unconstrained) as net_qty_unconstrained,
        cast(count(*) filter (where is_low_stock) as bigint) as low_stock_days
    from daily group by 1, 2 having count(*) = 7
),
ref_weeks as (
    select *, row_number() over (partition by sku order by week_start) as wk_no from complete_weeks
),
ref_ranked as (
    select sku, net_qty_unconstrained,
        row_number() over (partition by sku order by net_qty_unconstrained) as r,
        count(*) over (partition by sku) as n
    from ref_weeks where wk_no > 2 and low_stock_days <= 3
),
refs as (
    select s.sku, nullif(p.v, 0) as ref_p75, 3 * nullif(p.v, 0) as cap_qty
    from (select distinct sku from complete_weeks) s
    left join (select sku, max(net_qty_unconstrained) as v from ref_ranked
               where r = ceil(0.75 * n) group by 1) p on s.sku = p.sku
),
winsorized as (
    select w.sku, w.week_start, w.net_qty_raw,
        round(cast(cast(r.cap_qty as varchar) as decimal(38, 12)), 1)::double as winsor_cap_qty,
        round(cast(cast(r.ref_p75 as varchar) as decimal(38, 12)), 1)::double as winsor_ref_p75,
        case when r.cap_qty is not null then least(w.net_qty_unconstrained, r.cap_qty)
             else w.net_qty_unconstrained end as net_qty_unconstrained,
        w.low_stock_days
    from complete_weeks w left join refs r on w.sku = r.sku
),
weekly as (
    select w.*,
        count(*) over (partition by w.sku) >= 4 as has_min_history,
        coalesce(bool_or(w.net_qty_raw > 0 and w.week_start > m.max_week - 63) over (partition by w.sku), false)
            as is_active
    from winsorized w, (select max(week_start) as max_week from winsorized) m
)
"""

NORMALIZE_ORDER_LINES_SQL = FACTS_CTES + "select * from normalized"
CLEAN_ORDER_LINES_SQL = FACTS_CTES + "select * from clean"
DEMAND_ORDER_LINES_SQL = FACTS_CTES + "select * from demand"
SCOPE_ORDER_LINES_SQL = FACTS_CTES + "select * from scoped"
DEDUP_PRODUCT_CATEGORIES_SQL = FACTS_CTES + "select * from categories"
BRAND_CATEGORY_KEYS_SQL = FACTS_CTES + "select * from brand_keys"
SKU_LABELS_SQL = FACTS_CTES + "select * from labels"
PACK_SIZES_SQL = FACTS_CTES + r"""
select product_title,
    coalesce(try_cast(nullif(regexp_extract(product_title, '(?i)\(\s*([0-9]+)\s*PCS?/C', 1), '') as bigint), 1)
        as units_per_carton
from (select distinct product_title from normalized where product_title is not null)
"""
STOCKOUT_DAYS_SQL = FACTS_CTES + "select * from stockouts"
DAILY_SKU_SALES_SQL = FACTS_CTES + "select * from daily_sales"
DAILY_CALENDAR_SQL = FACTS_CTES + "select * from daily_raw"
FLAG_SALES_DAYS_SQL = FACTS_CTES + "select * from flagged"
IMPUTE_CENSORED_DEMAND_SQL = FACTS_CTES + "select * from daily"
WEEKLY_ROLLUP_SQL = FACTS_CTES + "select * from complete_weeks"
WINSOR_REFERENCE_SQL = FACTS_CTES + "select * from refs"
WINSORIZE_WEEKS_SQL = FACTS_CTES + "select * from winsorized"
WEEKLY_FACTS_SQL = FACTS_CTES + "select * from weekly"
CAP_UNITS_REMOVED_SQL = FACTS_CTES + """
select b.sku, sum(b.net_qty_unconstrained) as units_before, sum(a.net_qty_unconstrained) as units_after,
    cast(count(*) filter (where a.net_qty_unconstrained < b.net_qty_unconstrained) as bigint) as n_capped_weeks,
    case when sum(b.net_qty_unconstrained) > 0 then
        (sum(b.net_qty_unconstrained) - sum(a.net_qty_unconstrained)) / sum(b.net_qty_unconstrained) end
        as removed_share
from complete_weeks b join winsorized a on a.sku = b.sku and a.week_start = b.week_start
group by b.sku
"""
BUILD_SALES_FACTS_SQL = WEEKLY_FACTS_SQL
CHECK_NON_NEGATIVE_DEMAND_SQL = FACTS_CTES + """
select 'daily' as table_name, sku, sales_date as period_start, net_qty_unconstrained
from daily where net_qty_unconstrained < 0
union all
select 'weekly', sku, week_start, net_qty_unconstrained from weekly where net_qty_unconstrained < 0
"""
CHECK_UNIQUE_GRAIN_SQL = FACTS_CTES + """
select 'stock_metrics' as table_name, sku, snapshot_date as key_date, count(*) as n_rows
from stock_metrics group by 2, 3 having count(*) > 1
union all select 'daily', sku, sales_date, count(*) from daily group by 2, 3 having count(*) > 1
union all select 'weekly', sku, week_start, count(*) from weekly group by 2, 3 having count(*) > 1
union all select 'stockouts', sku, inventory_date, count(*) from stockouts group by 2, 3 having count(*) > 1
"""
CHECK_SERIES_GAPS_SQL = FACTS_CTES + """
select * from (
    select 'daily' as table_name, sku, count(*) as n_rows,
        cast(floor(date_diff('day', min(sales_date), max(sales_date)) / 1) + 1 as bigint) as expected_rows
    from daily group by sku
    union all
    select 'weekly', sku, count(*), cast(floor(date_diff('day', min(week_start), max(week_start)) / 7) + 1 as bigint)
    from weekly group by sku
    union all
    select 'stock_metrics', sku, count(*),
        cast(floor(date_diff('day', min(snapshot_date), max(snapshot_date)) / 1) + 1 as bigint)
    from stock_metrics group by sku
) where n_rows <> expected_rows
"""
CHECK_NOT_NULL_KEYS_SQL = FACTS_CTES + """
select * from (
    select 'order_line_items' as table_name, 'sku' as column_name, count(*) filter (where sku is null) as n_null
    from order_line_items
    union all select 'order_line_items', 'order_date', count(*) filter (where order_date is null) from order_line_items
    union all select 'daily', 'sku', count(*) filter (where sku is null) from daily
    union all select 'daily', 'sales_date', count(*) filter (where sales_date is null) from daily
    union all select 'weekly', 'sku', count(*) filter (where sku is null) from weekly
    union all select 'weekly', 'week_start', count(*) filter (where week_start is null) from weekly
    union all select 'labels', 'sku', count(*) filter (where sku is null) from labels
) where n_null > 0
"""
FACTS_QUALITY_REPORT_SQL = FACTS_CTES + """
, checks as (
    select 'unique' as check_name, 'daily' as table_name, 'sku,sales_date' as column_name,
        (select count(*) from (select 1 from daily group by sku, sales_date having count(*) > 1)) as n_violations
    union all select 'unique', 'weekly', 'sku,week_start',
        (select count(*) from (select 1 from weekly group by sku, week_start having count(*) > 1))
    union all select 'unique', 'stockouts', 'sku,inventory_date',
        (select count(*) from (select 1 from stockouts group by sku, inventory_date having count(*) > 1))
    union all select 'unique', 'labels', 'sku', (select count(*) from (select 1 from labels group by sku having count(*) > 1))
    union all select 'not_null', 'daily', 'sku', (select count(*) from daily where sku is null)
    union all select 'not_null', 'daily', 'sales_date', (select count(*) from daily where sales_date is null)
    union all select 'not_null', 'weekly', 'sku', (select count(*) from weekly where sku is null)
    union all select 'not_null', 'weekly', 'week_start', (select count(*) from weekly where week_start is null)
    union all select 'not_null', 'labels', 'sku', (select count(*) from labels where sku is null)
    union all select 'no_gaps', 'daily', 'sales_date', (select count(*) from (
        select sku from daily group by sku
        having count(*) <> date_diff('day', min(sales_date), max(sales_date)) + 1))
    union all select 'no_gaps', 'weekly', 'week_start', (select count(*) from (
        select sku from weekly group by sku
        having count(*) <> floor(date_diff('day', min(week_start), max(week_start)) / 7) + 1))
    union all select 'non_negative', 'daily', 'net_qty_unconstrained',
        (select count(*) from daily where net_qty_unconstrained < 0)
    union all select 'non_negative', 'weekly', 'net_qty_unconstrained',
        (select count(*) from weekly where net_qty_unconstrained < 0)
    union all select 'monday_start', 'weekly', 'week_start', (select count(*) from weekly where isodow(week_start) <> 1)
)
select check_name, table_name, column_name, cast(n_violations as bigint) as n_violations,
    n_violations = 0 as passed
from checks
"""
