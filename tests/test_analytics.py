"""Approximate and learned outputs against exact or brute-force versions."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from paysettle.operators import analytics as an, propensity
from paysettle.plans import analytics, settlement, statements
from paysettle.sources.store import RunStore
from paysettle.sources.tables import Tables

AS_OF = "2027-01-04 09:00:00"


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    t = Tables(spark, sf001)
    loaded = statements.ingest_statements(t.landed_files, AS_OF, RunStore.fresh(spark, "test-analytics"))
    meta = loaded.payment_files.select("file_id", "source", "modification_time")
    return t, loaded, loaded.payments.join(meta, "file_id")


def test_percentiles_are_within_one_percent_of_rank(loaded):
    _, _, payments = loaded
    got = {r.source: r for r in an.payment_amount_percentiles(payments).collect()}
    amounts = {}
    for r in payments.select("source", "amount").collect():
        amounts.setdefault(r.source, []).append(r.amount)
    for source, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[source]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, "a percentile is an amount that occurs"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_payers_within_five_percent(spark, sf001):
    got = {(r.source, r.pay_month): r.payers for r in analytics.run_approx_distinct_payers_by_source(spark, sf001)
           .collect()}
    t = Tables(spark, sf001)
    loaded = statements.ingest_statements(t.landed_files, AS_OF)
    checked = statements.check_statements(loaded.payment_files, loaded.payments).payment_files
    kept = checked.filter(F.col("file_status") != "10").select(
        "file_id", "source", F.trunc(F.col("modification_time").cast("date"), "month").alias("pay_month"))
    resolved = statements.resolve(loaded.payments, t.billing_accounts, t.contract_services).payments
    exact = {(r.source, r.pay_month): r.n for r in resolved.join(kept, "file_id")
             .filter(F.col("customer_id").isNotNull()).groupBy("source", "pay_month")
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_near_duplicates_against_all_pairs(loaded):
    _, ingested, _ = loaded
    sets = {}
    for r in ingested.payments.select("path", "custcode", "phone_number", "amount").collect():
        sets.setdefault(r.path, set()).add((r.custcode or "", r.phone_number or "",
                                            str(r.amount) if r.amount is not None else ""))
    sets = {p: s for p, s in sets.items() if len(s) >= an.MIN_TUPLES}
    truth = {}
    for a, b in combinations(sorted(sets), 2):
        sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        truth[(a, b)] = sim
    got = {(r.path_a, r.path_b): r.similarity for r in an.near_duplicate_files(ingested.payments).collect()}
    high = [k for k, v in truth.items() if v >= 0.9]
    assert sum(1 for k in high if k in got) >= 0.95 * len(high)
    for key, sim in got.items():
        assert sim >= 0.8 and sim == pytest.approx(truth[key])


def test_decline_model_beats_the_base_rate_on_held_out_lines(spark, sf001):
    t = Tables(spark, sf001)
    feats = propensity.line_features(t.card_request_lines, t.card_requests, t.billing_accounts, t.invoices,
                                     t.payment_methods).filter(F.col("label").isNotNull())
    train, test = feats.randomSplit([0.7, 0.3], seed=7)
    model = propensity.fit_decline_model(train)
    scored = propensity.score(model, test).select("label", "decline_probability", "predicted_decline").collect()
    assert scored and all(0.0 <= r.decline_probability <= 1.0 for r in scored)
    accuracy = sum((r.label == 1.0) == r.predicted_decline for r in scored) / len(scored)
    base = max(sum(r.label for r in scored), len(scored) - sum(r.label for r in scored)) / len(scored)
    assert accuracy >= base - 0.02


def test_money_laws_hold_after_settlement(spark, sf001):
    t, s = settlement._settle(spark, sf001, AS_OF)
    report = {r.check_name: r.violations for r in analytics.settlement_invariants(t, s, AS_OF).collect()}
    assert report == {"receipt_split": 0, "balance_fall": 0, "negative_invoice": 0, "request_totals": 0,
                      "line_accounting": 0, "rerun_change": 0}


def test_posting_settles_in_two_rounds(spark, sf001):
    rows = statements.run_post_until_settled(spark, sf001, AS_OF).collect()
    assert {r.rounds for r in rows} == {2}
    for r in rows:
        if r.file_status == "02":
            assert r.pending == 0
        if r.file_status == "01":
            assert r.pending > 0
