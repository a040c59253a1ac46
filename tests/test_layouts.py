"""Statement layouts from a table, original text of rejected records, and what became of each line.

Every source, statement and payment here is made up for the test.
"""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from paysettle.plans import statements
from paysettle.sources.store import RunStore
from paysettle.sources.tables import Tables
from tests.test_statements import AS_OF, center_detail, center_header, landed


def test_table_rows_load_what_the_built_in_layouts_load(spark, sf001):
    t = Tables(spark, sf001)
    known = [s.source for s in statements.ig.STATEMENT_SOURCES]
    rows = t.statement_layouts.filter(F.col("source").isin(known)).orderBy(F.desc("source"))
    columns = ["path", "line_no", "is_header", "is_detail", "line_num", "custcode", "phone_number", "amount", "error"]
    built_in = statements.statement_records(t.landed_files)[1].select(columns)
    by_table = statements.statement_records(t.landed_files, layouts=rows)[1].select(columns)
    assert by_table.count() > 0 and by_table.exceptAll(built_in).isEmpty() and built_in.exceptAll(by_table).isEmpty()


def test_a_new_source_needs_a_row_only(spark, sf001):
    schema = Tables(spark, sf001).statement_layouts.schema
    shop = ("north/shop", "UTF-8", "2099999", [(1, "#", True)], [(1, "#", False), (2, " ", False)], 1, 3, 5, 8, 10, 20, 22, 28, True)
    other = ("north/other", "UTF-7", "2099998", [(1, "#", True)], [], 1, 3, 5, 8, 10, 20, 22, 28, True)
    layouts = spark.createDataFrame([other, shop], schema)
    content = "#Платежі\n001 1.42 0000042 x   12.50\n002 1.43             7\n\nд03 1.44             1.00\n".encode()
    files = spark.createDataFrame([(f"file:/landing/cash/north/{s}/a.txt", None, 1, bytearray(content)) for s in ("shop", "other", "none")],
                                  "path string, modification_time timestamp_ntz, length bigint, content binary")
    store = RunStore.fresh(spark, "new-source")
    loaded = statements.ingest_statements(files, AS_OF, store, layouts=layouts)
    assert sorted((r.line_num, r.custcode, r.phone_number, str(r.amount)) for r in loaded.payments.collect()) == [
        (1, "1.42", "0000042", "12.50"), (2, "1.43", None, "7.00")]
    assert [r.gl_code for r in loaded.payment_files.collect()] == ["2099999"]
    bad = statements.write_bad_records(loaded, store, F.col("layout.charset")).collect()
    assert [(r.line_no, r.reason, r.text) for r in bad] == [(5, "conversion", "д03 1.44             1.00")]


def test_bad_files_hold_the_bytes_of_rejected_lines_in_order(spark):
    lines = [center_header(title="ПЛАТЕЖI"), center_detail("x", "код", amount="1.00"), center_detail("1", amount="2.00"),
             center_detail("1", "ёж", amount="3.00"), "итог", center_detail("2", amount="1,5") + "  ф  "]
    path = "file:/landing/cash/center/bank_1/a.txt"
    files = landed(spark, {path: lines, path.replace("a.txt", "good.txt"): lines[:1] + lines[2:3]}, crlf={path})
    store = RunStore.fresh(spark, "bad-files")
    loaded = statements.ingest_statements(files, AS_OF, store)
    bad = statements.write_bad_records(loaded, store, F.lit("IBM866")).collect()
    assert sorted((r.line_no, r.reason, r.text) for r in bad) == [
        (2, "conversion", lines[1]), (4, "primary_key", lines[3]), (6, "conversion", lines[5])]
    written = glob.glob(f"{store.path('bad_files').removeprefix('file:')}/*/*/part-*")
    assert len(written) == 1 and "file_name=a.txt" in written[0]
    with open(written[0], "rb") as file:
        assert file.read() == "".join(lines[i] + "\n" for i in (1, 3, 5)).encode("cp866")


def test_every_line_is_explained(spark):
    long_name = "file:/landing/cash/center/bank_1/name-of-20-chars.txt"
    files = landed(spark, {
        "file:/landing/cash/center/bank_1/a.txt": [
            center_detail("1", amount="1.00"), center_header(), center_detail("1", amount="1.00"),
            center_detail("2", amount="1.00", storno="0"), center_header(), center_detail("1", amount="1.00"), ""],
        long_name: [center_header(), center_detail("1", amount="1.00"), center_detail("1", amount="x")]})
    rows = statements.explain_lines(statements.ingest_statements(files, AS_OF)).collect()
    short = sorted((r.line_no, r.record, r.file_id, r.line_num, r.reason) for r in rows if r.path != long_name)
    assert short == [(1, "detail", 0, 1, "foreign_key"), (2, "header", 1, None, None), (3, "detail", 1, 1, None),
                     (4, "discard", None, None, None), (5, "header", 2, None, None), (6, "detail", 2, 1, None),
                     (7, "discard", None, None, None)]
    assert sorted((r.line_no, r.file_id, r.reason) for r in rows if r.path == long_name) == [
        (1, 3, "length"), (2, 3, "foreign_key"), (3, 3, "conversion")]


def test_cash_details_need_one_ledger_currency(spark, sf0001):
    details = statements.run_statement_cash_details(spark, sf0001)
    closed = details.filter("kind = 'full'").groupBy("cadoxact").count()
    assert details.count() > 0 and closed.filter("count > 1").isEmpty() and details.filter("cadamt_gl <= 0").isEmpty()
    receipts = spark.createDataFrame([(1, 1, 1)], "caxact long, file_id long, line_num long")
    allocations = spark.createDataFrame([(1, 5, 1, True)], "caxact long, ohxact long, allocated long, closes_invoice boolean")
    invoices = spark.createDataFrame([(5, "x")], "ohxact long, ohglar string")
    for currencies in (0, 1, 2):
        current = spark.range(currencies).withColumnRenamed("id", "fc_id")
        rows = statements.ledger.build_cash_details(allocations, None, receipts, invoices, current, AS_OF)
        assert rows.count() == (currencies == 1)
