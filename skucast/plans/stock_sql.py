"""Reference SQL (DuckDB dialect) for the store-page and stock-cover jobs."""

STOCK_CTES = r"""
with prods as (
    select page_id, fetch_date, generate_subscripts(products, 1) as product_pos, unnest(products) as prod
    from product_pages
),
variants as (
    select page_id, fetch_date, product_pos, prod.title as product_title, prod.status as sku_status,
        generate_subscripts(prod.variants, 1) as variant_pos, unnest(prod.variants) as v
    from prods
),
flat as (
    select page_id, fetch_date, cast(product_pos as bigint) as product_pos, cast(variant_pos as bigint) as variant_pos,
        product_title, sku_status, v.id as variant_id, v.sku as sku, v.inventory_item_id as inventory_item_id,
        v.inventory_quantity as legacy_inventory_quantity
    from variants
),
first_items as (
    select * from (
        select *, row_number() over (partition by fetch_date, inventory_item_id
                                     order by page_id, product_pos, variant_pos) as rn
        from flat where sku is not null and sku <> 'none') where rn = 1
),
levels as (
    select fetch_date, l.inventory_item_id as inventory_item_id, l.available as available
    from (select fetch_date, unnest(inventory_levels) as l from level_pages)
),
item_levels as (
    select fetch_date, inventory_item_id, coalesce(sum(available), 0) as level_qty from levels group by 1, 2
),
items as (
    select f.*, case when il.level_qty is not null then il.level_qty
                     when f.legacy_inventory_quantity is not null then f.legacy_inventory_quantity
                     else 0 end as item_qty
    from first_items f left join item_levels il
      on f.fetch_date = il.fetch_date and f.inventory_item_id = il.inventory_item_id
),
snapshot as (
    select fetch_date as snapshot_date, sku,
        arg_min(product_title, [page_id, product_pos, variant_pos]) filter (where product_title is not null)
            as product_title,
        arg_min(sku_status, [page_id, product_pos, variant_pos]) filter (where sku_status is not null)
            as sku_status,
        cast(sum(item_qty) as bigint) as inventory_qty
    from items group by 1, 2
),
line_versions as (
    select * from (
        select *, row_number() over (
            partition by line_item_id
            order by last_updated_at desc, net_qty asc nulls last) as rn
        from order_line_items) where rn = 1
),
rate_lines as (
    select * from line_versions
    where cancel_at is null
      and not regexp_matches(lower(coalesce(product_title, 'none')),
                             'excise|tax|fee|custom item|flavour menu|\brma\b|return variance')
      and not ends_with(coalesce(sku, 'none'), '-STH')
      and not starts_with(coalesce(customer_name, 'none'), 'HSE')
      and coalesce(sku, 'none') <> 'none'
      and net_qty is not null and net_qty <> 0
      and not regexp_matches(lower(coalesce(product_title, 'none')),
                             'variety carton|tester tips|variety stand|marketing')
      and not regexp_matches(lower(coalesce(customer_name, 'none')), 'staff purchase|demo account')
),
rates as (
    select d.snapshot_date, l.sku, sum(l.net_qty) / 14.0 as avg_daily_sales_14d
    from rate_lines l join (select distinct fetch_date as snapshot_date from product_pages) d
      on l.order_date >= d.snapshot_date - 14 and l.order_date < d.snapshot_date
    group by 1, 2
)
"""

FLATTEN_PRODUCT_VARIANTS_SQL = STOCK_CTES + "select * from flat"
INVENTORY_SNAPSHOT_SQL = STOCK_CTES + "select * from snapshot"
TRAILING_SALES_RATE_SQL = STOCK_CTES + "select * from rates"
STOCK_COVER_SQL = STOCK_CTES + """
select s.snapshot_date, s.sku, s.sku_status, s.inventory_qty,
    coalesce(r.avg_daily_sales_14d, 0) as avg_daily_sales_14d,
    case when r.avg_daily_sales_14d is null or r.avg_daily_sales_14d = 0 then null
         else s.inventory_qty / r.avg_daily_sales_14d end as stock_in_days
from snapshot s left join rates r on s.snapshot_date = r.snapshot_date and s.sku = r.sku
"""
