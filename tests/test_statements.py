"""Statement layouts, quarantine rules, duplicates, payer identification and posting.

Every statement file, customer and phone number here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paysettle.operators import identity, ingest as ig
from paysettle.plans import statements
from paysettle.sources.store import RunStore

AS_OF = "2027-01-04 09:00:00"
LANDED_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"


def put(line: str, pos: int, text: str) -> str:
    """Write ``text`` into ``line`` at a 1-based position, padding with blanks."""
    line = line.ljust(pos - 1 + len(text))
    return line[:pos - 1] + text + line[pos - 1 + len(text):]


def center_header(digit: str = "1", title: str = "ПЛАТЕЖI") -> str:
    return put(put(put("", 7, "UMC-"), 11, digit), 20, title)


def center_detail(num: str, code: str = "", phone: str = "", amount: str = "", storno: str = " ") -> str:
    line = put("", 1, "|")
    line = put(line, 2, num.rjust(4))
    line = put(line, 6, "|11.12.2003")
    line = put(line, 27, "|" + code.ljust(20))
    line = put(line, 48, "|")
    line = put(line, 51, storno)
    line = put(line, 53, "|" + phone.ljust(7) + "|")
    line = put(line, 62, amount.rjust(10))
    return put(line, 72, "|")


def east_header() -> str:
    return put(put("    РЕЄСТР ПЛАТЕЖIВ", 55, "33"), 75, "*")


def east_detail(num: str, code: str = "", phone: str = "", amount: str = "") -> str:
    line = put("", 1, num.rjust(5))
    line = put(line, 7, ": ")
    line = put(line, 37, code)
    line = put(line, 48, phone)
    return put(line, 91, amount.rjust(7) + ":")


def landed(spark, files: dict[str, list[str]], crlf: set[str] = frozenset()):
    rows = []
    for i, (path, lines) in enumerate(files.items()):
        end = "\r\n" if path in crlf else "\n"
        data = (end.join(lines) + end).encode("cp866") if lines else b""
        rows.append((path, dt.datetime(2026, 1, 1 + i), len(data), bytearray(data)))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_ruler_example_gives_the_same_fields_in_both_layouts(spark):
    files = {
        "file:/landing/cash/center/bank_1/a.txt": [center_header(), center_detail("1", "1.42", "0000042", "123.45")],
        "file:/landing/cash/east/east_1/b.txt": [east_header(), east_detail("1", "1.42", "0000042", "123.45")],
    }
    loaded = statements.ingest_statements(landed(spark, files), AS_OF)
    got = sorted((r.line_num, r.custcode, r.phone_number, r.amount) for r in loaded.payments.collect())
    assert got == [(1, "1.42", "0000042", Decimal("123.45"))] * 2


def test_discovery_skips_handled_copies_pipe_and_unknown_folders(spark):
    files = {
        "file:/landing/cash/center/bank_1/a.txt": [center_header()],
        "file:/landing/cash/center/bank_1/a.txt.proc": [center_header()],
        "file:/landing/cash/payments.fifo": [],
        "file:/landing/cash/north/north_1/c.txt": [center_header()],
        "file:/landing/cash/center/bank_1/empty.txt": [],
    }
    found = {r.path: r for r in ig.discover_statement_files(landed(spark, files)).collect()}
    assert set(found) == {"file:/landing/cash/center/bank_1/a.txt", "file:/landing/cash/north/north_1/c.txt",
                          "file:/landing/cash/center/bank_1/empty.txt"}
    assert found["file:/landing/cash/north/north_1/c.txt"].skipped
    assert found["file:/landing/cash/center/bank_1/a.txt"].gl_code == "2012010"


def test_lines_are_decoded_and_split(spark):
    files = {"file:/landing/cash/center/bank_3/a.txt": [center_header("3"), "", "   Разом"]}
    df = ig.read_statement_lines(ig.discover_statement_files(landed(spark, files, crlf=set(files))))
    got = [(r.line_no, r.text) for r in df.orderBy("line_no").collect()]
    assert got == [(1, center_header("3")), (2, ""), (3, "   Разом")]


def test_quarantine_rules_and_linking(spark):
    path = "file:/landing/cash/center/bank_1/0101000001.txt"
    long_name = "file:/landing/cash/center/bank_1/a_very_long_name.txt"
    files = {
        path: [
            center_detail("1", "1.7", "", "10.00"),            # above every header
            center_header(),
            center_detail("1", "1.1", "", "10.00"),            # accepted
            center_detail("2", "1.2", "", "1 2.00"),           # inner blank: conversion
            center_detail("3", "1.3", "", ""),                 # blank amount: not_null
            center_detail("1", "1.4", "", "11.00"),            # repeated line number
            center_detail("4", "1.5", "", "5.00", storno="0"),  # storno: discarded
            center_detail("5", "1.6", "", "-7.50"),            # negative amounts load
            center_detail("x", "1.8", "", "1.00"),             # line number not a number
            center_header(),
            center_detail("1", "1.9", "", "2.00"),             # second header: new file id
        ],
        long_name: [center_header(), center_detail("1", "1.1", "", "3.00")],
    }
    loaded = statements.ingest_statements(landed(spark, files), AS_OF)
    q = {(r.path, r.line_no): (r.file_id, r.reason) for r in loaded.quarantine.collect()}
    assert q[(path, 1)] == (0, "foreign_key")
    assert q[(path, 3)][1] is None
    assert q[(path, 4)][1] == "conversion"
    assert q[(path, 5)][1] == "not_null"
    assert q[(path, 6)][1] == "primary_key"
    assert (path, 7) not in q
    assert q[(path, 8)][1] is None
    assert q[(path, 9)][1] == "conversion"
    assert q[(path, 11)][0] != q[(path, 3)][0] and q[(path, 11)][1] is None
    assert q[(long_name, 2)][1] == "foreign_key"
    summary = {r.path: (r.loaded, r.bad, r.discarded, r.outcome) for r in loaded.summary.collect()}
    assert summary[path] == (2 + 3, 5, 1, "warning")
    assert summary[long_name] == (0, 2, 0, "warning")


def test_east_phone_stops_at_the_first_blank(spark):
    files = {"file:/landing/cash/east/east_1/e.txt": [
        east_header(), east_detail("1", "1.5", "00000564", "5.00"), east_detail("2", "1.6", "0000013 x", "6.00")]}
    loaded = statements.ingest_statements(landed(spark, files), AS_OF)
    q = {r.line_num: (r.phone_number, r.reason) for r in loaded.quarantine.collect()}
    assert q[1] == ("00000564", "length")
    assert q[2] == ("0000013", None)


def test_duplicates_keep_the_first_file(spark):
    body = [center_header(), center_detail("1", "1.1", "", "10.00"), center_detail("2", "1.2", "", "5.00")]
    other = [center_header(), center_detail("1", "1.1", "", "15.00")]
    files = {f"file:/landing/cash/center/bank_1/{n}.txt": body for n in ("a", "b", "c")}
    files["file:/landing/cash/center/bank_1/d.txt"] = other
    files["file:/landing/cash/center/bank_1/e.txt"] = [center_header()]
    loaded = statements.ingest_statements(landed(spark, files), AS_OF)
    report = {r.file_id: (r.file_status, r.duplicate_of, r.line_count)
              for r in statements.check_statements(loaded.payment_files, loaded.payments).report.collect()}
    assert report == {1: ("01", None, 2), 2: ("10", 1, 2), 3: ("10", 1, 2), 4: ("01", None, 1),
                      5: ("00", None, None)}


@pytest.fixture(scope="module")
def payer_tables(spark):
    accounts = spark.createDataFrame(
        [(1, "2.1", "X"), (2, "1.2", "X"), (3, "1.3", None), (4, "1.4", "X"), (5, "1.4", "X")],
        "customer_id bigint, custcode string, paymntresp string")
    services = spark.createDataFrame(
        [(1, 2, 1, "500000002", None), (2, 3, 2, "500000003", dt.date(2026, 1, 1)),
         (3, 4, 3, "500000009", None), (4, 5, 4, "500000009", None)],
        "co_id bigint, customer_id bigint, dn_id bigint, dn_num string, cs_deactiv_date date")
    return accounts, services


def test_resolve_prefers_code_then_phone(spark, payer_tables):
    accounts, services = payer_tables
    payments = spark.createDataFrame(
        [(1, 1, "2.1", "0000002", None, None), (1, 2, "9.9", "0000002", None, None),
         (1, 3, None, "0000003", None, None), (1, 4, "1.4", None, None, None),
         (1, 5, None, "0000009", None, None), (1, 6, " 2.1", None, None, None),
         (1, 7, "2.1", None, 3, None), (1, 8, "2.1", None, None, "X")],
        "file_id bigint, line_num bigint, custcode string, phone_number string, customer_id bigint, "
        "processed string")
    got = {r.line_num: (r.customer_id, r.matched_by, r.ambiguous)
           for r in identity.resolve_payers(payments, accounts, services).collect()}
    assert got == {1: (1, "code", False), 2: (2, "phone", False), 3: (None, None, False),
                   4: (4, "code", True), 5: (4, "phone", True), 6: (None, None, False),
                   7: (3, None, False), 8: (None, None, False)}


def test_whole_cash_flow_on_the_odd_tables(spark, odd_dir):
    _, store, loaded, posted = statements.statements_to_ledger(spark, odd_dir, AS_OF)
    files = {r.file_id: r.file_status for r in posted.payment_files.collect()}
    pending = {r.file_id for r in posted.payments.filter(F.col("processed").isNull()).collect()}
    duplicates = {k for k, v in files.items() if v == "10"}
    assert duplicates, "the odd tables hold files sent twice"
    for file_id, status in files.items():
        if status == "02":
            assert file_id not in pending
    assert posted.outcomes.filter(F.col("file_id").isin(list(duplicates))).count() == 0
    details = {r[0]: r[1] for r in store.read("posted_cash_details").groupBy("cadxact").agg(F.sum("cadamt_gl")).collect()}
    paid = {r[0]: r[1] for r in posted.allocations.groupBy("caxact").agg(F.sum("allocated")).collect()}
    assert paid and details == paid
    again = statements.post_statements(posted.payment_files, posted.payments, posted.invoices, posted.accounts,
                                       AS_OF, RunStore.fresh(spark, "test-second-post"))
    assert again.outcomes.count() == 0


def test_payments_without_a_key_spread_over_tasks(spark):
    payments = spark.range(2000).selectExpr(
        "id as file_id", "1L as line_num", "cast(null as string) as custcode", "cast(null as string) as phone_number",
        "cast(null as bigint) as customer_id", "cast(null as string) as processed")
    accounts = spark.createDataFrame([(1, "1.1")], "customer_id bigint, custcode string")
    services = spark.createDataFrame([(1, "500000001", None)], "customer_id bigint, dn_num string, cs_deactiv_date date")
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        rows = (identity.resolve_payers(payments, accounts, services)
                .groupBy(F.spark_partition_id()).agg(F.count("*"), F.count("customer_id")).collect())
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert sum(r[1] for r in rows) == 2000 and max(r[1] for r in rows) < 1000 and all(r[2] == 0 for r in rows)
