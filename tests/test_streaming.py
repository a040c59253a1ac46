"""Incremental loading and settlement survive stops and never apply a file twice.

The statement files, requests and replies here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from paysettle.streaming import jobs
from tests.test_statements import LANDED_SCHEMA, center_detail, center_header

AS_OF = "2027-01-04 09:00:00"


def _snapshot(spark, folder: str, name: str, files: dict[str, tuple[dt.datetime, str]]):
    rows = [(p, ts, len(t.encode("cp866")), bytearray(t.encode("cp866"))) for p, (ts, t) in files.items()]
    spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _statement(*lines: str) -> str:
    return "\n".join(lines) + "\n"


def test_ingest_follows_arrival_and_loads_each_path_once(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="ingest-state-")
    a = "file:/landing/cash/center/bank_1/a.txt"
    b = "file:/landing/cash/center/bank_1/b.txt"
    c = "file:/landing/cash/center/bank_1/c.txt"
    body = _statement(center_header(), center_detail("1", "1.1", "", "10.00"))
    _snapshot(spark, landing, "landed_files_1", {b: (dt.datetime(2026, 1, 2), body),
                                                 a: (dt.datetime(2026, 1, 3), body)})
    store, checkpoint = f"{state}/store", f"{state}/checkpoint"
    jobs.ingest_statements_incremental(jobs.snapshot_stream(spark, landing, "*.parquet"), store, checkpoint, AS_OF)
    first = {r.path: r.file_id for r in jobs.loaded_payments(spark, store).collect()}
    assert first == {b: 1, a: 2}, "ids follow modification time, not the path"

    changed = _statement(center_header(), center_detail("1", "1.1", "", "99.00"))
    _snapshot(spark, landing, "landed_files_2", {a: (dt.datetime(2026, 1, 5), changed),
                                                 c: (dt.datetime(2026, 1, 4), body)})
    jobs.ingest_statements_incremental(jobs.snapshot_stream(spark, landing, "*.parquet"), store, checkpoint, AS_OF)
    jobs.ingest_statements_incremental(jobs.snapshot_stream(spark, landing, "*.parquet"), store, checkpoint, AS_OF)
    rows = jobs.loaded_payments(spark, store).collect()
    assert {(r.path, r.file_id, r.amount) for r in rows} == {
        (b, 1, Decimal("10.00")), (a, 2, Decimal("10.00")), (c, 3, Decimal("10.00"))}


def test_resent_files_are_found_across_batches(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="resent-state-")
    body = _statement(center_header(), center_detail("1", "1.1", "", "10.00"), center_detail("2", "1.2", "", "5.0"))
    first = "file:/landing/cash/center/bank_1/first.txt"
    again = "file:/landing/cash/center/bank_1/again.txt"
    _snapshot(spark, landing, "landed_files_1", {first: (dt.datetime(2026, 1, 1), body)})
    handler = jobs._fingerprint_handler(f"{state}/store", AS_OF)
    jobs._run(jobs.snapshot_stream(spark, landing, "*.parquet"), handler, f"{state}/checkpoint")
    _snapshot(spark, landing, "landed_files_2", {again: (dt.datetime(2026, 2, 1), body)})
    jobs._run(jobs.snapshot_stream(spark, landing, "*.parquet"), handler, f"{state}/checkpoint")
    from paysettle.sources.store import RunStore
    from paysettle.streaming.batches import read_committed
    prints = read_committed(RunStore(spark, f"{state}/store"), "fingerprints").drop("batch_id")
    got = {r.path: (r.first_path, r.resent) for r in jobs.first_of_fingerprints(prints).collect()}
    assert got == {first: (first, False), again: (first, True)}


def _request_tables(spark, sf0001: str) -> str:
    """A folder of tables with two open card requests."""
    root = tempfile.mkdtemp(prefix="settle-root-")
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet")
              for name in ("card_products", "currency_versions", "invoices", "billing_accounts")}
    day = dt.date(2026, 12, 1)
    tables["card_requests"] = spark.createDataFrame(
        [(1, 1, day, 1, "BE633501.UMC", 2, 3000, "IE633501.UMC", 0, 0, None),
         (2, 1, day, 2, "BE633502.UMC", 1, 500, "IE633502.UMC", 0, 0, None)],
        "file_id bigint, pm_id bigint, entdate date, seq_id bigint, fbname string, fbcount bigint, "
        "fbamount bigint, finame string, ficount bigint, fiamount bigint, processed string")
    tables["card_request_lines"] = spark.createDataFrame(
        [(1, 1, 4, "4273010000000004", 1000, day, 0, "0", None), (1, 2, 9, "4273010000000009", 2000, day, 0, "0", None),
         (2, 1, 4, "4273010000000004", 500, day, 0, "0", None)],
        "file_id bigint, line_num bigint, customer_id bigint, cardnum string, amount bigint, entdate date, "
        "amount_paid bigint, err_id string, status string")
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def test_settlement_stream_refuses_a_reply_settled_in_an_earlier_batch(spark, sf0001):
    root = _request_tables(spark, sf0001)
    landing = tempfile.mkdtemp(prefix="landing-")
    reply1 = "ie633501.umc:1;\n2:4273010000000009:2000:51;\nie633501.umc:2000:control_group;\n"
    reply2 = "ie633502.umc:0;\nie633502.umc:0:control_group;\n"
    p1 = "file:/landing/card/in/e/IE633501.UMC"
    p2 = "file:/landing/card/in/e/IE633502.UMC"
    _snapshot(spark, landing, "landed_files_1", {p1: (dt.datetime(2026, 12, 2), reply1)})
    state = tempfile.mkdtemp(prefix="settle-state-")
    store, checkpoint = f"{state}/store", f"{state}/checkpoint"
    jobs.settle_responses_incremental(jobs.snapshot_stream(spark, landing, "*.parquet"), root, store, checkpoint, AS_OF)
    _snapshot(spark, landing, "landed_files_2", {p2: (dt.datetime(2026, 12, 3), reply2),
                                                 p1: (dt.datetime(2026, 12, 4), reply1)})
    jobs.settle_responses_incremental(jobs.snapshot_stream(spark, landing, "*.parquet"), root, store, checkpoint, AS_OF)
    from paysettle.sources.store import RunStore
    from paysettle.streaming.batches import read_committed
    s = RunStore(spark, store)
    settled = {(r.file_id, r.line_num): r.outcome for r in read_committed(s, "settled_lines").collect()}
    assert settled == {(1, 1): "paid", (1, 2): "declined", (2, 1): "paid"}
    codes = sorted((r.finame, r.code) for r in read_committed(s, "reply_verdicts").collect())
    assert codes == [("IE633501.UMC", -14), ("IE633501.UMC", 0), ("IE633502.UMC", 0)]
    receipts = read_committed(s, "cash_receipts").orderBy("caxact").collect()
    assert [(r.file_id, r.line_num, r.caxact) for r in receipts] == [(1, 1, 1), (2, 1, 2)]
    assert read_committed(s, "advances").filter(F.col("customer_id") == 4).count() >= 1


def _two_file_table(spark) -> str:
    """A folder of tables whose landed files, two copies of a statement, are a folder of two Parquet files."""
    root = tempfile.mkdtemp(prefix="tables-")
    body = _statement(center_header(), center_detail("1", "1.1", "", "10.00"))
    rows = [(f"file:/landing/cash/center/bank_1/{name}.txt", dt.datetime(2026, 1, day), len(body), bytearray(body.encode("cp866")))
            for day, name in ((1, "one"), (2, "two"))]
    spark.createDataFrame(rows, LANDED_SCHEMA).repartition(2, "path").write.parquet(f"{root}/landed_files.parquet")
    return root


def test_replies_settle_from_a_table_that_is_a_folder(spark, sf0001):
    root = _request_tables(spark, sf0001)
    reply = "ie633501.umc:1;\n2:4273010000000009:2000:51;\nie633501.umc:2000:control_group;\n"
    _snapshot(spark, root, "landed_files.parquet", {"file:/landing/card/in/e/IE633501.UMC": (dt.datetime(2026, 12, 2), reply)})
    rows = jobs.run_settle_responses_incremental(spark, root, AS_OF).collect()
    assert {(r.file_id, r.line_num): r.outcome for r in rows} == {(1, 1): "paid", (1, 2): "declined"}


def test_resent_files_are_found_in_a_table_that_is_a_folder(spark):
    got = jobs.run_detect_resent_files_across_runs(spark, _two_file_table(spark)).collect()
    assert {r.path.rsplit("/", 1)[1]: r.resent for r in got} == {"one.txt": False, "two.txt": True}


def test_statements_load_from_a_table_that_is_a_folder(spark):
    rows = jobs.run_ingest_statements_incremental(spark, _two_file_table(spark)).collect()
    assert {(r.path.rsplit("/", 1)[1], r.file_id, r.amount) for r in rows} == {
        ("one.txt", 1, Decimal("10.00")), ("two.txt", 2, Decimal("10.00"))}


def test_ids_of_rejected_headers_are_never_reused(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="ingest-ids-")
    long_name = "file:/landing/cash/center/bank_1/a_name_longer_than_fifteen.txt"
    later = "file:/landing/cash/center/bank_1/later.txt"
    body = _statement(center_header(), center_detail("1", "1.1", "", "10.00"))
    _snapshot(spark, landing, "landed_files_1", {long_name: (dt.datetime(2026, 1, 1), body)})
    store, checkpoint = f"{state}/store", f"{state}/checkpoint"
    jobs.ingest_statements_incremental(jobs.snapshot_stream(spark, landing, "*.parquet"), store, checkpoint, AS_OF)
    _snapshot(spark, landing, "landed_files_2", {later: (dt.datetime(2026, 1, 2), body)})
    jobs.ingest_statements_incremental(jobs.snapshot_stream(spark, landing, "*.parquet"), store, checkpoint, AS_OF)
    rows = {r.path: r.file_id for r in jobs.loaded_payments(spark, store).collect()}
    assert rows == {later: 2}, "the rejected header of the first batch took id 1"


def test_statement_files_stream_from_a_landing_folder(spark):
    from pathlib import Path

    from paysettle.sources.files import stream_landing
    landing = Path(tempfile.mkdtemp(prefix="landing-files-"))
    state = tempfile.mkdtemp(prefix="landing-state-")
    folder = landing / "cash" / "center" / "bank_1"
    folder.mkdir(parents=True)
    (folder / "one.txt").write_bytes(_statement(center_header(), center_detail("1", "1.1", "", "10.00"))
                                     .encode("cp866"))
    (folder / "one.txt.proc").write_bytes(b"handled copy")
    cash_root = f"file:{landing}/cash/"
    store, checkpoint = f"{state}/store", f"{state}/checkpoint"
    jobs.ingest_statements_incremental(stream_landing(spark, str(landing)), store, checkpoint, AS_OF, cash_root)
    (folder / "two.txt").write_bytes(_statement(center_header(), center_detail("1", "1.2", "", "5.00"))
                                     .encode("cp866"))
    jobs.ingest_statements_incremental(stream_landing(spark, str(landing)), store, checkpoint, AS_OF, cash_root)
    rows = {(r.path.rsplit("/", 1)[1], r.file_id, r.amount) for r in jobs.loaded_payments(spark, store).collect()}
    assert rows == {("one.txt", 1, Decimal("10.00")), ("two.txt", 2, Decimal("5.00"))}


def test_incremental_jobs_equal_the_batch_jobs(spark, sf001):
    from paysettle.plans import settlement, statements
    incremental = jobs.run_ingest_statements_incremental(spark, sf001, AS_OF)
    batch = statements.ingest_statements(
        statements.Tables(spark, sf001).landed_files, AS_OF).payments
    cols = ["path", "line_no", "line_num", "amount", "phone_number", "custcode"]
    assert incremental.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(incremental.select(*cols)).count() == 0
    settled_stream = jobs.run_settle_responses_incremental(spark, sf001, AS_OF)
    settled_batch = settlement.run_settle_responses(spark, sf001, AS_OF)
    assert settled_stream.exceptAll(settled_batch).count() == 0
    assert settled_batch.exceptAll(settled_stream).count() == 0


def test_a_failed_attempt_is_never_read(spark):
    from paysettle.sources.store import RunStore
    from paysettle.streaming.batches import BatchStore, is_committed, read_committed
    root = tempfile.mkdtemp(prefix="attempts-")
    failed = BatchStore(spark, root, 0)
    failed.write("rows", spark.createDataFrame([(1,)], "x bigint"))
    assert not is_committed(RunStore(spark, root), 0)
    assert read_committed(RunStore(spark, root), "rows").count() == 0
    retry = BatchStore(spark, root, 0)
    retry.write("rows", spark.createDataFrame([(2,)], "x bigint"))
    retry.commit()
    assert [r.x for r in read_committed(RunStore(spark, root), "rows").collect()] == [2]
