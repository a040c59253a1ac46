"""Oldest-first allocation against a sequential model of the original loop."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st

from paysettle.functions import sequences
from paysettle.operators import ledger
from tests.helpers import bag

INVOICE_SCHEMA = ("ohxact bigint, customer_id bigint, ohstatus string, ohinvtype bigint, "
                  "ohopnamt_gl decimal(18,2), ohopnamt_doc decimal(18,2), ohglar string")
RECEIPT_SCHEMA = "caxact bigint, customer_id bigint, cachkamt decimal(18,2)"


def sequential(invoices, receipts, keep_zero):
    """Receipts in order consume open invoices in order: whole ones, then one in part.

    With ``keep_zero`` a receipt used up exactly by a whole invoice goes on to the next
    open invoice and records a zero part there.
    """
    open_items = [[x, a] for x, a in invoices]
    out = []
    for caxact, amount in receipts:
        rest = amount
        for item in open_items:
            if item[1] == 0:
                continue
            if rest == 0 and not keep_zero:
                break
            if item[1] <= rest:
                out.append((caxact, item[0], item[1], True))
                rest -= item[1]
                item[1] = 0
            else:
                out.append((caxact, item[0], rest, False))
                item[1] -= rest
                rest = 0
                break
    return out


def cents(c: int) -> Decimal:
    return (Decimal(c) / 100).quantize(Decimal("0.01"))


customer = st.tuples(st.lists(st.integers(1, 12), min_size=0, max_size=6),
                     st.lists(st.integers(1, 15), min_size=1, max_size=5))


@pytest.fixture(autouse=True)
def tiny_blocks(monkeypatch):
    # Blocks of two ids and five cents make every scan cross many blocks.
    monkeypatch.setattr(sequences, "DEFAULT_ID_BLOCK", 2)
    monkeypatch.setattr(ledger, "POSITION_BLOCK", Decimal("0.05"))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(customer, min_size=1, max_size=4), st.booleans())
def test_allocation_matches_sequential_loop(spark, customers, keep_zero):
    invoices, receipts, expected = [], [], []
    ohxact, caxact = 1, 1
    for cid, (inv_amounts, rc_amounts) in enumerate(customers, start=1):
        inv = []
        for a in inv_amounts:
            inv.append((ohxact, a))
            invoices.append((ohxact, cid, "IN", 5, cents(a), cents(a), "3610005"))
            ohxact += 2
        rc = []
        for a in rc_amounts:
            rc.append((caxact, a))
            receipts.append((caxact, cid, cents(a)))
            caxact += 3
        expected += [(c, x, cid, cents(v), closes) for c, x, v, closes in sequential(inv, rc, keep_zero)]
    # An invoice of another type and a closed one never receive money.
    invoices.append((999, 1, "IN", 1, cents(5), cents(5), "3610001"))
    invoices.append((1001, 1, "IN", 5, cents(0), cents(0), "3610005"))
    inv_df = spark.createDataFrame(invoices, INVOICE_SCHEMA)
    rc_df = spark.createDataFrame(receipts, RECEIPT_SCHEMA)
    got = ledger.allocate_fifo(rc_df, inv_df, (5, 8), keep_zero).select(
        "caxact", "ohxact", "customer_id", "allocated", "closes_invoice")
    assert bag(got.collect()) == bag(expected)


def test_running_total_crosses_blocks(spark):
    rows = [(1, i, Decimal(i)) for i in range(1, 30)] + [(2, 5, Decimal(7))]
    df = spark.createDataFrame(rows, "k bigint, id bigint, v decimal(18,2)")
    out = sequences.running_total(df, ["k"], "id", "v", "before").collect()
    got = {(r.k, r.id): r.before for r in out}
    assert got[(1, 1)] == 0 and got[(1, 29)] == sum(range(1, 29)) and got[(2, 5)] == 0


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 500).selectExpr("id * 7 % 1000 as k").repartition(7)
    base = spark.createDataFrame([(41,)], "m bigint")
    out = sequences.number_rows(df, ["k"], "n", start=1, base=base).orderBy("k").collect()
    assert [r.n for r in out] == list(range(42, 542))


def test_hot_customer_is_allocated_exactly(spark):
    # One customer holds a third of all invoices and receipts.
    invoices, receipts, model_inv, model_rc = [], [], {}, {}
    for x in range(1, 301):
        cid = 1 if x % 3 == 0 else 2 + x % 17
        amount = 1 + (x * 7) % 23
        invoices.append((x, cid, "IN", 5, cents(amount), cents(amount), "3610005"))
        model_inv.setdefault(cid, []).append((x, amount))
    for c in range(1, 151):
        cid = 1 if c % 3 == 0 else 2 + c % 17
        amount = 1 + (c * 11) % 31
        receipts.append((c, cid, cents(amount)))
        model_rc.setdefault(cid, []).append((c, amount))
    expected = [(c, x, cid, cents(v), closes) for cid in model_rc
                for c, x, v, closes in sequential(model_inv.get(cid, []), model_rc[cid], True)]
    got = ledger.allocate_fifo(spark.createDataFrame(receipts, RECEIPT_SCHEMA),
                               spark.createDataFrame(invoices, INVOICE_SCHEMA), (5, 8), True)
    assert bag(got.select("caxact", "ohxact", "customer_id", "allocated", "closes_invoice").collect()) == bag(expected)
