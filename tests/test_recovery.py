"""Declined card debits and the money that made up for them."""

from datetime import date, datetime
from decimal import Decimal

from paysettle.operators.recovery import declined_debit_recovery
from paysettle.plans import statements


def test_only_later_days_count_and_each_line_for_itself(spark):
    day = lambda n: date(2026, 3, n)
    lines = spark.createDataFrame([
        (1, 1, 7, 5000, day(1), 0, "51", "X"),
        (1, 1, 7, 5000, day(1), 0, "51", "X"),  # a copy of the row
        (2, 1, 7, 6000, day(2), 0, "99", "X"),
        (3, 1, 7, 2000, day(2), 2000, "0", "X"),
        (4, 1, 7, 1000, day(4), 0, "51", "X"),
        (5, 1, 8, 1000, day(1), 0, "51", "X"),  # never paid
        (6, 1, 8, 1000, day(1), 0, "0", None),  # no reply yet
        (7, 1, 8, 0, day(1), 0, "51", "X"),
    ], "file_id long, line_num long, customer_id long, amount long, entdate date, amount_paid long, err_id string, status string")
    errors = spark.createDataFrame([("51", "No funds")], "err_id string, err_desc string")
    receipts = spark.createDataFrame([(1, 7, Decimal("30.00")), (2, 7, Decimal("5.00"))],
                                     "file_id long, customer_id long, cachkamt decimal(18,2)")
    files = spark.createDataFrame([(1, datetime(2026, 3, 3, 23, 59)), (2, datetime(2026, 3, 4))],
                                  "file_id long, modification_time timestamp_ntz")
    rows = declined_debit_recovery(lines, errors, receipts, files).orderBy("file_id").collect()
    assert [(r.file_id, r.err_desc, r.recovered_on, int(r.by_card), int(r.by_cash)) for r in rows] == [
        (1, "No funds", day(3), 20, 30), (2, None, None, 0, 35), (4, "No funds", None, 0, 0), (5, "No funds", None, 0, 0)]


def test_whole_tables_equal_a_plain_loop(spark, sf001):
    t, _, loaded, posted = statements.statements_to_ledger(spark, sf001)
    lines = [r for r in t.card_request_lines.dropDuplicates(["file_id", "line_num"]).collect() if r.status == "X"]
    came = {r.file_id: r.modification_time.date() for r in loaded.payment_files.collect()}
    money = [(r.customer_id, r.entdate, Decimal(r.amount_paid) / 100, 0) for r in lines if r.amount_paid > 0]
    money += [(r.customer_id, came[r.file_id], 0, r.cachkamt) for r in posted.receipts.collect()]
    want = {}
    for line in lines:
        if line.amount > 0 and line.amount_paid == 0:
            later = [m for m in money if m[0] == line.customer_id and m[1] > line.entdate]
            card = cash = 0
            recovered = None
            for day in sorted({m[1] for m in later}):
                card += sum(m[2] for m in later if m[1] == day)
                cash += sum(m[3] for m in later if m[1] == day)
                if card + cash >= Decimal(line.amount) / 100:
                    recovered = day
                    break
            want[line.file_id, line.line_num] = recovered, card, cash
    found = declined_debit_recovery(t.card_request_lines, t.bank_errors, posted.receipts, loaded.payment_files).collect()
    assert {(r.file_id, r.line_num): (r.recovered_on, r.by_card, r.by_cash) for r in found} == want
    assert len(found) == len(want) and any(day for day, _, _ in want.values())
