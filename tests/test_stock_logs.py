"""Legacy stock-log parsing against a plain-Python parse of the same lines."""

import csv
import datetime as dt
import io
from collections import defaultdict

from skucast.sources.stock_logs import merge_stock_logs, parse_stock_logs
from skucast.sources.tables import read_source


def _num(s):
    try:
        return float(s.strip())
    except (ValueError, AttributeError):
        return None


def _date(s):
    try:
        return dt.datetime.strptime(s[:10], "%Y-%m-%d").date() if s and len(s) >= 10 else None
    except ValueError:
        return None


def brute_parse(rows):
    files = defaultdict(dict)
    for f, n, line in rows:
        files[f][n] = line
    out = {}
    for f, lines in files.items():
        header = [h.strip() for h in next(csv.reader([lines[1]]))]
        for n, line in lines.items():
            if n == 1:
                continue
            vals = next(csv.reader(io.StringIO(line)), [])
            rec = {h: (vals[i] if i < len(vals) and vals[i] != "" else None) for i, h in enumerate(header)}
            layout = "liquids" if "Brand" in header else "devices" if "PUBLISHED" in header else "house"
            sku = rec.get("SKU", rec.get("HOUSE SKU"))
            qty = _num(rec.get("QTY_merged", rec.get("STOCK_merged")))
            cover = _num(rec.get("STOCK IN DAYS", rec.get("STOCK_IN_DAYS")))
            if layout == "liquids":
                title = (rec.get("Brand") or "").strip() + "-" + (rec.get("Flavor") or "").strip()
                cover = 0.0 if qty is not None and qty <= 0 else None
            else:
                title = rec.get("Product Name", rec.get("Product Title"))
            out[(f, n)] = (_date(rec.get("Recording_date")), sku.strip() if sku is not None else None, title,
                           rec.get("PUBLISHED") if layout == "devices" else None, qty, cover)
    return out


def test_parse_matches_python_csv(spark, data_root):
    d = f"{data_root}/odd"
    raw = read_source(spark, d, "stock_log_lines")
    expected = brute_parse([tuple(r) for r in raw.collect()])
    got = {(r.file_name, r.line_no): (r.snapshot_date, r.sku, r.product_title, r.sku_status, r.inventory_qty,
                                      r.stock_in_days)
           for r in parse_stock_logs(raw).collect()}
    assert got == expected


def test_merge_takes_worst_reading(spark):
    # Made-up log lines for the test.
    rows = [
        ("devices_stock_log_1.csv", 1, "Recording_date,SKU,Product Name,PUBLISHED,STOCK_merged,STOCK IN DAYS"),
        ("devices_stock_log_1.csv", 2, "2025-06-27AM,A,Kit,TRUE,4,9"),
        ("devices_stock_log_1.csv", 3, "2025-06-27PM, A ,\"Kit, big\",TRUE,2.5,#DIV/0!"),
        ("devices_stock_log_1.csv", 4, "2025-13-27AM,A,Kit,TRUE,1,1"),
        ("devices_stock_log_1.csv", 5, "2025-06-28AM,nan,Kit,TRUE,1,1"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    merged = merge_stock_logs(parse_stock_logs(lines)).collect()
    assert len(merged) == 1
    r = merged[0]
    assert (r.sku, r.snapshot_date, r.inventory_qty, r.stock_in_days, r.product_title) == (
        "A", dt.date(2025, 6, 27), 2, 9.0, "Kit")


def test_csv_files_round_trip(spark, data_root, tmp_path):
    from skucast.sources.stock_logs import read_stock_log_files

    d = f"{data_root}/sf0.001"
    raw = read_source(spark, d, "stock_log_lines")
    by_file = {}
    for r in raw.collect():
        by_file.setdefault(r.file_name, {})[r.line_no] = r.line
    for name, lines in by_file.items():
        (tmp_path / name).write_text("\n".join(lines[i] for i in sorted(lines)) + "\n")
    back = read_stock_log_files(spark, str(tmp_path))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in raw.collect())


def test_json_pages_round_trip(spark, data_root, tmp_path):
    from skucast.operators.inventory import flatten_variants, read_page_files

    d = f"{data_root}/sf0.001"
    pages = read_source(spark, d, "product_pages")
    levels = read_source(spark, d, "level_pages")
    pages.write.json(str(tmp_path / "products"))
    levels.write.json(str(tmp_path / "levels"))
    p2, l2 = read_page_files(spark, str(tmp_path / "products"), str(tmp_path / "levels"))
    assert sorted(map(tuple, flatten_variants(p2).collect())) == sorted(map(tuple, flatten_variants(pages).collect()))
    assert l2.count() == levels.count()


def test_merge_matches_python(spark, data_root):
    d = f"{data_root}/odd"
    raw = read_source(spark, d, "stock_log_lines")
    parsed = brute_parse([tuple(r) for r in raw.collect()])
    rank = {"liquids": 1, "devices": 2, "house": 3}
    groups = {}
    for (f, n), (date, sku, title, status, qty, cover) in parsed.items():
        if date is None or qty is None or sku is None or sku == "" or sku.lower() in ("none", "nan"):
            continue
        layout = "liquids" if f.startswith("liquids") else "devices" if f.startswith("devices") else "house"
        groups.setdefault((sku, date), []).append(((rank[layout], f, n), title, status, qty, cover))
    expected = {}
    for key, rows in groups.items():
        rows.sort()
        title = next((r[1] for r in rows if r[1] is not None), None)
        status = next((r[2] for r in rows if r[2] is not None), None)
        covers = [r[4] for r in rows if r[4] is not None]
        expected[key] = (title, status, int(round(min(r[3] for r in rows))), min(covers) if covers else None)
    got = {(r.sku, r.snapshot_date): (r.product_title, r.sku_status, r.inventory_qty, r.stock_in_days)
           for r in merge_stock_logs(parse_stock_logs(raw)).collect()}
    assert got == expected


def test_wide_headers_and_words_that_look_like_numbers(spark):
    """Invented lines: the needed columns stand after twenty others, and quantities hold text."""
    extra = ",".join(f"x{i}" for i in range(20))
    lines = [("w.csv", 1, f"{extra},Recording_date,HOUSE SKU,Product Title,QTY_merged,STOCK_IN_DAYS")]
    lines += [("w.csv", k + 2, f"{extra},2025-01-02AM,S{k},T,{q},3") for k, q in enumerate(["7", "nan", "12d", "-1.50", "1e1", "Infinity"])]
    parsed = parse_stock_logs(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert [r.inventory_qty for r in parsed.orderBy("line_no").collect()] == [7.0, None, None, -1.5, 10.0, None]
    merged = merge_stock_logs(parsed).orderBy("sku").collect()
    assert [(r.sku, r.inventory_qty, r.stock_in_days) for r in merged] == [("S0", 7, 3.0), ("S3", -2, 3.0), ("S4", 10, 3.0)]


def test_quantities_that_no_long_can_hold_count_for_nothing(spark):
    # Made-up readings of one day.
    day = dt.date(2025, 1, 6)
    rows = [("a", day, None, None, q, None, "liquids", "f.csv", n) for n, q in enumerate([1e30, -1e30, 7.0, float("nan"), None])]
    rows += [("b", day, None, None, 1e30, None, "liquids", "f.csv", 9)]
    parsed = spark.createDataFrame(rows, "sku string, snapshot_date date, product_title string, sku_status string, inventory_qty double, "
                                         "stock_in_days double, layout string, file_name string, line_no long")
    assert [(r.sku, r.inventory_qty) for r in merge_stock_logs(parsed).collect()] == [("a", 7)]
