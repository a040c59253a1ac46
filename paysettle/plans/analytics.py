"""Analytics and audit jobs over the stored tables and the results of the flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysettle.operators import analytics as an, identity, propensity
from paysettle.operators.requests import request_control_totals
from paysettle.plans import settlement, statements
from paysettle.sources.store import RunStore
from paysettle.sources.tables import Tables

DEFAULT_AS_OF = statements.DEFAULT_AS_OF


def run_ambiguous_payer_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return identity.ambiguous_payer_keys(t.billing_accounts, t.contract_services)


def _accepted_with_source(spark: SparkSession, root: str, as_of: str, name: str):
    t = Tables(spark, root)
    store = RunStore.fresh(spark, name)
    loaded = statements.ingest_statements(t.landed_files, as_of, store)
    meta = loaded.payment_files.select("file_id", "source", "modification_time", "file_name")
    return t, store, loaded, loaded.payments.join(meta, "file_id")


def run_payment_amount_percentiles(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median, 90th and 99th percentile of accepted payment amounts per source."""
    _, _, _, payments = _accepted_with_source(spark, root, as_of, "percentiles")
    return an.payment_amount_percentiles(payments)


def run_approx_distinct_payers_by_source(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct identified payers per source and month; duplicate files excluded."""
    t, store, loaded, _ = _accepted_with_source(spark, root, as_of, "distinct-payers")
    checked = statements.check_statements(loaded.payment_files, loaded.payments)
    kept = checked.payment_files.filter(F.col("file_status") != "10").select(
        "file_id", "source", F.trunc(F.col("modification_time").cast("date"), "month").alias("pay_month"))
    resolved = statements.resolve(loaded.payments, t.billing_accounts, t.contract_services).payments
    return an.approx_distinct_payers(resolved.join(kept, "file_id"))


def run_near_duplicate_statement_files(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    _, _, loaded, _ = _accepted_with_source(spark, root, as_of, "near-duplicates")
    return an.near_duplicate_files(loaded.payments)


def run_decline_propensity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return propensity.decline_propensity(t.card_request_lines, t.card_requests, t.billing_accounts,
                                         t.invoices, t.payment_methods)


def settlement_invariants(t: Tables, s: settlement.Settlement, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows breaking each money law after a settlement run, and after running it again."""
    after = settlement.next_state(t, s)
    alloc = s.allocations.groupBy("caxact").agg(F.sum("allocated").alias("_alloc"))
    adv = s.advances.groupBy("caxact").agg(F.sum(-F.col("ohopnamt_gl")).alias("_adv"))
    split = (s.receipts.join(alloc, "caxact", "left").join(adv, "caxact", "left")
             .filter(F.coalesce("_alloc", F.lit(0)) + F.coalesce("_adv", F.lit(0)) != F.col("cachkamt")))
    received = s.receipts.groupBy("customer_id").agg(F.sum("cachkamt").alias("_received"))
    fall = (t.billing_accounts.select("customer_id", F.col("cscurbalance").alias("_old"))
            .join(after.billing_accounts.select("customer_id", F.col("cscurbalance").alias("_new")), "customer_id")
            .join(received, "customer_id", "left")
            .filter(F.col("_old") - F.col("_new") != F.coalesce("_received", F.lit(0))))
    negative = after.invoices.filter((F.col("ohstatus") == "IN") & (F.col("ohopnamt_gl") < 0))
    totals = request_control_totals(after.card_requests.select("file_id", "fbname"), after.card_request_lines) \
        .select("file_id", F.col("fbcount").alias("_c"), F.col("fbamount").alias("_a"))
    req = (after.card_requests.join(totals, "file_id")
           .filter((F.col("fbcount") != F.col("_c")) | (F.col("fbamount") != F.col("_a"))))
    lines = s.settled.filter((F.col("amount_paid") != 0) & (F.col("amount_paid") != F.col("amount")))
    again = settlement.settle_responses(after, RunStore.fresh(t.spark, "settle-rerun"), as_of)
    rerun = again.settled.count() + again.receipts.count() + again.advances.count() + again.closed.count()
    rows = [("receipt_split", split.count()), ("balance_fall", fall.count()),
            ("negative_invoice", negative.count()), ("request_totals", req.count()),
            ("line_accounting", lines.count()), ("rerun_change", rerun)]
    # Six counts computed by distributed jobs; the frame holds only the report.
    return t.spark.createDataFrame(rows, "check_name string, violations bigint")


def run_settlement_invariants(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t, s = settlement._settle(spark, root, as_of)
    return settlement_invariants(t, s, as_of)
