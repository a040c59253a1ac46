"""The hand-worked card round trip: request file, bank reply, settlement, replay.

All customers, cards, invoices and replies here are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from paysettle.plans import requests as pr, settlement
from paysettle.sources.store import RunStore
from paysettle.sources.tables import Tables

AS_OF = "2003-12-11 12:00:00"

PRODUCTS = [(1, "E", "414901", "1", "/bank/out/e", "/landing/card/in/e", "2031010", "9999984")]
PRODUCT_SCHEMA = ("pm_id bigint, card_type string, card_prefix string, prgcode string, fbpath string, "
                  "fipath string, glacode string, cagldis string")
ACCOUNT_SCHEMA = ("customer_id bigint, custcode string, prgcode string, cscurbalance decimal(18,2), "
                  "paymntresp string, unbilled_amount decimal(18,2), csentdate timestamp_ntz")
METHOD_SCHEMA = "customer_id bigint, seq_id bigint, payment_type bigint, bankaccno string, entdate timestamp_ntz"
INVOICE_SCHEMA = ("ohxact bigint, customer_id bigint, ohstatus string, ohinvtype bigint, "
                  "ohopnamt_gl decimal(18,2), ohopnamt_doc decimal(18,2), ohglar string, "
                  "ohentdate timestamp_ntz, ohrefnum string")
REQUEST_SCHEMA = ("file_id bigint, pm_id bigint, entdate date, seq_id bigint, fbname string, fbcount bigint, "
                  "fbamount bigint, finame string, ficount bigint, fiamount bigint, processed string")
LINE_SCHEMA = ("file_id bigint, line_num bigint, customer_id bigint, cardnum string, amount bigint, "
               "entdate date, amount_paid bigint, err_id string, status string")

OPEN_ROWS = [  # customer: (ohxact, status, amount)
    (1, [(101, "IN", "60.00"), (102, "IN", "40.00")]),
    (2, [(201, "IN", "80.00"), (202, "IN", "50.00"), (203, "CO", "-30.00")]),
    (3, [(301, "IN", "70.00")]),
    (4, [(401, "IN", "50.00"), (402, "IN", "20.00"), (403, "CO", "-20.00")]),
    (5, [(501, "IN", "49.99")]),
]

EXPECTED_REQUEST = """be334501.umc:4;
1:4149010000000001:12550:11122003;
2:4149010000000002:10000:11122003;
3:4149010000000003:7000:11122003;
4:4149010000000004:5000:11122003;
be334501.umc:34550:control_group;
"""

REPLY = """ie334501.umc:2;
2:4149010000000002:0:00;
3:4149010000000003:7000:51;
ie334501.umc:7000:control_group;
"""


def _tables(spark) -> Tables:
    import datetime as dt
    ts = dt.datetime(2003, 1, 1)
    accounts = [(k, f"1.{k}", "1", Decimal("0.00"), "X", Decimal("25.50") if k == 1 else None, ts)
                for k in range(1, 6)]
    methods = [(k, 1, -4, f"41490100000000{k:02d}", ts) for k in range(1, 6)]
    invoices = [(x, k, s, 5 if s == "IN" else 1, Decimal(a), Decimal(a), "3610005", ts, None)
                for k, rows in OPEN_ROWS for x, s, a in rows]
    frames = {
        "card_products": spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA),
        "billing_accounts": spark.createDataFrame(accounts, ACCOUNT_SCHEMA),
        "payment_methods": spark.createDataFrame(methods, METHOD_SCHEMA),
        "invoices": spark.createDataFrame(invoices, INVOICE_SCHEMA),
        "card_requests": spark.createDataFrame([], REQUEST_SCHEMA),
        "card_request_lines": spark.createDataFrame([], LINE_SCHEMA),
        "currency_versions": spark.createDataFrame(
            [(1, 1, "X", "UAH"), (1, 2, "X", "UAH"), (2, 1, None, "USD")],
            "fc_id bigint, version bigint, gl_curr string, currency_code string"),
    }
    return Tables(spark, "unused", frames)


def _landed(spark, path: str, text: str):
    data = text.encode("ascii")
    return spark.createDataFrame([(path, None, len(data), bytearray(data))],
                                 "path string, modification_time timestamp_ntz, length bigint, content binary")


@pytest.fixture(scope="module")
def request_run(spark):
    t = _tables(spark)
    store = RunStore.fresh(spark, "test-card-request")
    run = pr.request_debits(t, store, store.path("bank"), 1, "50.00", AS_OF)
    return t, store, run


def test_request_file_is_byte_exact(request_run):
    _, _, run = request_run
    assert [name for name, _ in run.files] == ["BE334501.UMC"]
    path = run.files[0][1]
    local = Path(path[len("file:"):] if path.startswith("file:") else path)
    assert local.read_text() == EXPECTED_REQUEST
    assert str(local).endswith("/bank/out/e/BE334501.UMC")


def test_request_header_totals(request_run):
    _, _, run = request_run
    head = run.headers.collect()
    assert len(head) == 1
    assert (head[0].fbname, head[0].finame, head[0].fbcount, head[0].fbamount) == ("BE334501.UMC", "IE334501.UMC",
                                                                                   4, 34550)


def test_settlement_of_the_reply(spark, request_run):
    t, store, run = request_run
    state = pr.after_request(t, run).with_tables(
        landed_files=_landed(spark, "file:/landing/card/in/e/IE334501.UMC", REPLY))
    s = settlement.settle_responses(state, RunStore.fresh(spark, "test-card-settle"), AS_OF)
    outcomes = {r.customer_id: (r.outcome, r.amount_paid, r.err_id) for r in s.settled.collect()}
    assert outcomes == {1: ("paid", 12550, "0"), 2: ("paid", 10000, "00"), 3: ("declined", 0, "51"),
                        4: ("paid", 5000, "0")}
    details = s.cash_details.collect()
    assert len(details) == 7 and s.receipts.count() == 3
    assert sum(d.cadamt_gl for d in details) == Decimal("275.50")
    by_target = {(d.cadoxact, d.kind): d.cadamt_gl for d in details if d.kind != "advance"}
    assert by_target == {(101, "full"): Decimal("60.00"), (102, "full"): Decimal("40.00"),
                         (201, "full"): Decimal("80.00"), (202, "partial"): Decimal("20.00"),
                         (401, "full"): Decimal("50.00"), (402, "partial"): Decimal("0.00")}
    advances = s.advances.collect()
    assert [(a.customer_id, a.ohopnamt_gl, a.ohstatus, a.ohrefnum) for a in advances] == \
        [(1, Decimal("-25.50"), "CO", "IE334501.UMC")]
    changes = {r.ohxact: (r.ohopnamt_gl, r.ohopnamt_doc) for r in s.invoice_changes.collect()}
    assert changes[202] == (Decimal("30.00"), Decimal("30.00"))
    assert changes[402] == (Decimal("20.00"), Decimal("20.00"))
    closed = s.closed.collect()
    assert [(c.ficount, c.fiamount, c.processed) for c in closed] == [(2, 7000, "X")]
    balances = {r.customer_id: r.received for r in s.balances.collect()}
    assert balances == {1: Decimal("125.50"), 2: Decimal("100.00"), 4: Decimal("50.00")}

    replay = settlement.settle_responses(settlement.next_state(state, s), RunStore.fresh(spark, "test-replay"), AS_OF)
    verdicts = replay.verdicts.select("verdict", "code").collect()
    assert [(v.verdict, v.code) for v in verdicts] == [("processed", -14)]
    assert replay.settled.count() == 0


def test_second_request_of_the_day_gets_sequence_two(spark, request_run):
    t, store, run = request_run
    again = pr.after_request(t, run)
    headers, _ = pr.new_request(again, 1, "50.00", AS_OF)
    row = headers.collect()[0]
    assert (row.file_id, row.seq_id, row.fbname) == (2, 2, "BE334502.UMC")


def test_unknown_product_and_negative_threshold(spark):
    t = _tables(spark)
    store = RunStore.fresh(spark, "test-card-codes")
    assert pr.request_debits(t, store, store.path("bank"), 9, "50.00", AS_OF).code == -1
    assert pr.request_debits(t, store, store.path("bank"), 1, "-1", AS_OF).code == -2


def test_nobody_qualifying_makes_no_file(spark):
    t = _tables(spark)
    store = RunStore.fresh(spark, "test-card-empty")
    run = pr.request_debits(t, store, store.path("bank"), 1, "100000.00", AS_OF)
    assert run.code == 0 and run.files == [] and run.headers.count() == 0


def test_sequence_over_99_is_refused(spark):
    t = _tables(spark)
    import datetime as dt
    day = dt.date(2003, 12, 11)
    full = spark.createDataFrame(
        [(k, 1, day, k, f"BE3345{k:02d}.UMC", 0, 0, f"IE3345{k:02d}.UMC", 0, 0, "X") for k in range(1, 100)],
        REQUEST_SCHEMA)
    headers, _ = pr.new_request(t.with_tables(card_requests=full), 1, "50.00", AS_OF)
    assert headers.count() == 0


def test_two_ledger_currencies_settle_nothing(spark, request_run):
    t, _, run = request_run
    currencies = spark.createDataFrame([(1, 1, "X", "UAH"), (2, 1, "X", "USD")],
                                       "fc_id bigint, version bigint, gl_curr string, currency_code string")
    state = pr.after_request(t, run).with_tables(
        landed_files=_landed(spark, "file:/landing/card/in/e/IE334501.UMC", REPLY), currency_versions=currencies)
    s = settlement.settle_responses(state, RunStore.fresh(spark, "test-no-currency"), AS_OF)
    assert [(v.verdict, v.code) for v in s.verdicts.collect()] == [("no_currency", None)]
    assert s.settled.count() == 0 and s.receipts.count() == 0 and s.closed.count() == 0
