"""Invariants of composite jobs on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysettle.operators import identity
from paysettle.plans import requests as pr, statements
from paysettle.sources.tables import Tables

AS_OF = "2027-01-04 09:00:00"


def test_all_products_take_consecutive_ids(spark, sf001):
    t = Tables(spark, sf001)
    rows = pr.run_request_debits_all_products(spark, sf001, "100.00", AS_OF).collect()
    max_id = t.card_requests.agg(F.max("file_id")).first()[0]
    files = sorted({(r.pm_id, r.file_id, r.fbname) for r in rows})
    assert [f[1] for f in files] == list(range(max_id + 1, max_id + 1 + len(files)))
    assert [f[0] for f in files] == sorted(f[0] for f in files)
    for pm_id, file_id, _ in files:
        nums = sorted(r.line_num for r in rows if r.file_id == file_id)
        assert nums == list(range(1, len(nums) + 1))
    single = pr.run_request_debits(spark, sf001, 1, "100.00", AS_OF).collect()
    first = [f for f in files if f[0] == 1]
    if first:
        assert {(r.customer_id, r.cardnum, r.amount) for r in single} == \
            {(r.customer_id, r.cardnum, r.amount) for r in rows if r.pm_id == 1}


def test_rendered_request_files_match_their_lines(spark, sf001):
    t = Tables(spark, sf001)
    text = pr.run_write_request_file(spark, sf001).collect()
    lines = t.card_request_lines.dropDuplicates(["file_id", "line_num"]).join(
        t.card_requests.select("file_id", "fbname"), "file_id")
    totals = {r.fbname: (r.n, r.total) for r in lines.groupBy("fbname")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")).collect()}
    by_file = {}
    for r in text:
        by_file.setdefault(r.fbname, {})[r.line_no] = r.text
    assert set(by_file) == set(totals)
    for name, body in by_file.items():
        n, total = totals[name]
        assert sorted(body) == list(range(1, n + 3))
        assert body[1] == f"{name.lower()}:{n};"
        assert body[n + 2] == f"{name.lower()}:{total}:control_group;"
        assert sum(int(body[i].split(":")[2]) for i in range(2, n + 2)) == total
        assert all(len(v) <= 100 for v in body.values())


def test_load_log_accounts_for_every_line(spark, sf001):
    t = Tables(spark, sf001)
    loaded = statements.ingest_statements(t.landed_files, AS_OF)
    per_file = {r.path: r.n for r in loaded.records.groupBy("path").agg(F.count(F.lit(1)).alias("n")).collect()}
    both = {r.path: r.n for r in loaded.records.filter(F.col("is_header") & F.col("is_detail"))
            .groupBy("path").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in loaded.summary.collect():
        if r.outcome == "skipped":
            assert (r.loaded, r.bad, r.discarded, r.success) == (0, 0, 0, False)
        else:
            assert r.loaded + r.bad + r.discarded == per_file.get(r.path, 0) + both.get(r.path, 0)
            assert r.success


def test_unidentified_causes(spark, sf001):
    t = Tables(spark, sf001)
    rows = statements.run_unidentified_payments(spark, sf001, AS_OF).collect()
    codes = {r.custcode for r in t.billing_accounts.select("custcode").collect()}
    phones = {r.dn_num for r in identity.phone_candidates(t.contract_services).collect()}
    for r in rows:
        assert r.custcode not in codes
        assert r.phone_number is None or "50" + r.phone_number not in phones
        expected = ("no_keys" if r.custcode is None and r.phone_number is None else
                    "code_unknown" if r.phone_number is None else
                    "phone_unknown" if r.custcode is None else "both_unknown")
        assert r.cause == expected


def test_checking_twice_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    loaded = statements.ingest_statements(t.landed_files, AS_OF)
    first = statements.check_statements(loaded.payment_files, loaded.payments)
    again = statements.check_statements(first.payment_files, loaded.payments)
    before = {r.file_id: r.file_status for r in first.payment_files.collect()}
    after = {r.file_id: r.file_status for r in again.payment_files.collect()}
    assert before == after and "10" in before.values()
