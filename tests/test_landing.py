"""CSV landing: field splitting, cleaning, typing and the batch load report."""

import datetime as dt
from decimal import Decimal

from cellarlens.sources import landing

SALES_HEADER = ("InventoryId,Store,Brand,Description,Size,SalesQuantity,SalesDollars,SalesPrice,SalesDate,"
                "Volume,Classification,ExciseTax,VendorNo,VendorName")

# Made-up delivery lines exercising the dirty-field rules.
SALES_LINES = [
    (1, SALES_HEADER),
    (2, ' 1_A_5 , 1 ,5,"Gin, Dry","12"" Barrel",162.5,10.005,2.00,2024-1-5,750,1,0.5,10,NULL\r'),
    (3, "2_B_6,2,6,Rum,,Unknown,,,2024-02-30"),
    (4, '3_C_7,\\N,7,"NULL",750mL,-162.5,1,1,2024-12-31,1,1,1,1,"  Vendor  ",extra'),
]


def landing_frame(spark, files):
    rows = [(batch, name, no, line) for batch, name, lines in files for no, line in lines]
    return spark.createDataFrame(rows, "batch string, file_name string, line_no bigint, line string")


def test_sales_fields(spark):
    df = landing_frame(spark, [("b1", "sales.csv", SALES_LINES)])
    got = {r.line_no: r for r in landing.parse_file(df, "sales.csv").collect()}
    assert sorted(got) == [2, 3, 4]
    a = got[2]
    assert (a.InventoryId, a.Store, a.ProductId, a.Description, a.Size) == ("1_A_5", 1, 5, "Gin, Dry", '12" Barrel')
    assert (a.SalesQuantity, a.SalesDollars, a.SalesPrice) == (163, Decimal("10.01"), Decimal("2.00"))
    assert (a.SalesDate, a.Volume, a.ExciseTax, a.VendorNo, a.VendorName) == (
        dt.date(2024, 1, 5), 750, Decimal("0.50"), 10, None)
    b = got[3]
    assert (b.Size, b.SalesQuantity, b.SalesDollars, b.SalesDate, b.Volume, b.VendorName) == (
        None, None, None, None, None, None)
    c = got[4]
    assert (c.Store, c.Description, c.SalesQuantity, c.VendorName) == (None, "NULL", -163, "Vendor")


def test_purchase_dates_and_numbers(spark):
    header = "InventoryId,Store,Brand,Description,Size,VendorNumber,VendorName,PONumber,PODate,ReceivingDate"
    line = ' 9_X_1,9,1,"Wine ""Red""",750mL,77,"ACME, INC",5,2024-03-09,2024-3-10,2024-13-01,,1.255,12.5'
    df = landing_frame(spark, [("b", "purchases.csv", [(1, header), (2, line)])])
    r = landing.parse_file(df, "purchases.csv").collect()[0]
    assert (r.Description, r.VendorName, r.PONumber) == ('Wine "Red"', "ACME, INC", 5)
    assert (r.PODate, r.ReceivingDate, r.InvoiceDate, r.PayDate) == (
        dt.date(2024, 3, 9), dt.date(2024, 3, 10), None, None)
    assert (r.PurchasePrice, r.Quantity, r.Dollars, r.Classification) == (Decimal("1.26"), 13, None, None)


def test_load_report_and_rerun(spark, scratch):
    files = [
        ("a", "sales.csv", SALES_LINES),
        ("a", "sales.csv", SALES_LINES[1:2]),  # a repeated copy of one line loads once
        ("a", "purchases.csv", [(1, "InventoryId,Store")]),
        ("b", "vendor_invoice.csv", [(1, "VendorNumber,VendorName"), (2, "1,V")]),
    ]
    df = landing_frame(spark, files)
    target = str(scratch / "landing_load")
    first = {(r.batch, r.table_name): (r.rows_loaded, r.status) for r in landing.load_landing(df, target, repeated=True).collect()}
    assert len(first) == 12
    assert first[("a", "sales")] == (3, "loaded")
    assert first[("a", "purchases")] == (0, "failed")
    assert first[("b", "vendor_invoice")] == (1, "loaded")
    assert first[("b", "sales")] == (0, "failed")
    again = {(r.batch, r.table_name): (r.rows_loaded, r.status) for r in landing.load_landing(df, target, repeated=True).collect()}
    assert again == first
    assert spark.read.parquet(f"{target}/sales").count() == 3
    assert spark.read.parquet(f"{target}/vendor_invoice").count() == 1


def test_tables_exist_without_rows_and_a_failing_file_stops_no_other(spark, scratch):
    target = scratch / "landing_failures"
    target.mkdir()
    (target / "purchases").write_text("a file where the table's folder should be")
    df = landing_frame(spark, [("a", "sales.csv", SALES_LINES), ("a", "purchases.csv", [(1, "InventoryId"), (2, "1_A_5,1,5")]),
                               ("a", "vendor_invoice.csv", [(1, "VendorNumber,VendorName")])])
    report = {r.table_name: (r.rows_loaded, r.status) for r in landing.load_landing(df, str(target)).collect()}
    assert report.pop("sales") == (3, "loaded")
    assert set(report.values()) == {(0, "failed")} and len(report) == 5
    for file_name in ("sales.csv", "vendor_invoice.csv", "end_inventory.csv"):  # with rows, header only, absent
        found = spark.read.parquet(str(target / landing.target_name(file_name)))
        types = lambda schema: {f.name: f.dataType for f in schema.fields}
        assert types(found.schema) == types(landing.target_schema(file_name))
        assert found.count() == (3 if file_name == "sales.csv" else 0)


def _python_field_rules(raw_line, dtype):
    """Straightforward restatement of the field rules with the csv module, for comparison."""
    import csv
    import re
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    line = raw_line[:-1] if raw_line.endswith("\r") else raw_line
    fields = next(csv.reader([line], quotechar='"', doublequote=True, skipinitialspace=False))
    quoted = [f.strip(" ").startswith('"') for f in re.findall(r'(?:^|,)( *"(?:[^"]|"")*" *|[^,]*)', line)]
    out = []
    for i, field in enumerate(dtype):
        if i >= len(fields):
            out.append(None)
            continue
        text = fields[i].strip(" ")
        if text == "" or (not quoted[i] and text in ("NULL", "\\N")):
            out.append(None)
            continue
        kind = field
        if kind == "str":
            out.append(text)
        elif kind in ("int", "dec"):
            try:
                num = Decimal(text)
                if not num.is_finite():
                    raise InvalidOperation
                q = Decimal(1) if kind == "int" else Decimal("0.01")
                out.append(int(num.quantize(q, ROUND_HALF_UP)) if kind == "int" else num.quantize(q, ROUND_HALF_UP))
            except InvalidOperation:
                out.append(None)
        else:
            m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", text)
            try:
                out.append(dt.date(int(m[1]), int(m[2]), int(m[3])) if m else None)
            except ValueError:
                out.append(None)
    return out


def _kinds(table):
    from pyspark.sql import types as T

    from cellarlens.sources.schemas import raw_schema
    kinds = []
    for f in raw_schema(table).fields:
        if isinstance(f.dataType, T.StringType):
            kinds.append("str")
        elif isinstance(f.dataType, T.DecimalType):
            kinds.append("dec")
        elif isinstance(f.dataType, T.DateType):
            kinds.append("date")
        else:
            kinds.append("int")
    return kinds


def test_parse_matches_python_rules_on_landed_files(spark, data_dir):
    lines = spark.read.parquet(str(data_dir / "sf0.01" / "csv_landing.parquet"))
    for file_name, table in (("sales.csv", "store_sales"), ("purchases.csv", "purchases")):
        parsed = {(r.batch, r.line_no): list(r)[2:] for r in landing.parse_file(lines, file_name).collect()}
        raw = lines.filter((lines.file_name == file_name) & (lines.line_no > 1)).collect()
        assert len(parsed) == len({(r.batch, r.line_no) for r in raw})
        kinds = _kinds(table)
        for r in raw:
            assert parsed[(r.batch, r.line_no)] == _python_field_rules(r.line, kinds), r.line


def test_odd_fields_keep_their_place(spark):
    long_text = "x" * 100_000
    lines = [(1, SALES_HEADER), (2, ",5,6"), (3, f'1_A_1,1,2,"{long_text}",,162.49999999999')]
    rows = {r.line_no: r for r in landing.parse_file(landing_frame(spark, [("b", "sales.csv", lines)]), "sales.csv").collect()}
    assert (rows[2].InventoryId, rows[2].Store, rows[2].ProductId) == (None, 5, 6)
    assert (rows[3].Description, rows[3].SalesQuantity) == (long_text, 162)


def test_csv_files_follow_the_landing_rules(spark, scratch):
    path = scratch / "sales_file.csv"
    path.write_text("\n".join(line for _, line in SALES_LINES) + "\n")
    from cellarlens.sources.catalog import read_raw_csv
    landed = landing.parse_file(landing_frame(spark, [("b", "sales.csv", SALES_LINES)]), "sales.csv").drop("batch", "line_no")
    key = lambda r: str(r.InventoryId)
    assert sorted(read_raw_csv(spark, str(path), "store_sales").collect(), key=key) == sorted(landed.collect(), key=key)


def test_parse_moves_no_lines(spark):
    df = landing.parse_file(landing_frame(spark, [("a", "sales.csv", SALES_LINES)]), "sales.csv")
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_faults_tell_blank_missing_and_surplus_fields_apart(spark):
    full = "1,V,2024-01-05,7,2024-01-05,2024-01-05,1,1.00,1.00"
    lines = [(2, f"{full},"), (3, full), (4, f"{full},NULL,"), (5, f'{full},x," a ""b"" "'), (6, f"{full}0.001,x\r"), (7, "")]
    rows = landing.field_faults(landing_frame(spark, [("b", "vendor_invoice.csv", lines), ("b", "other.csv", lines)])).collect()
    found = {(r.line_no, r.Position): (r.ColumnName, r.Reason, r.RawValue) for r in rows}
    assert len(found) == len(rows)
    assert {k: v for k, v in found.items() if k[0] < 7} == {
        (3, 10): ("Approval", "missing", None), (4, 11): (None, "surplus", None), (5, 11): (None, "surplus", 'a "b"'),
        (6, 9): ("Freight", "unreadable", "1.000.001")}
    assert [found[7, i][1] for i in range(2, 11)] == ["missing"] * 9 and (7, 1) not in found


def test_faults_clean_each_field_once(spark):
    plan = landing.field_faults(landing_frame(spark, [("b", "sales.csv", SALES_LINES)]))._jdf.queryExecution().optimizedPlan().toString()
    after_cleaning, explode, _ = plan.partition("Generate ")
    assert explode and "Filter" in after_cleaning and "trim(" not in after_cleaning
