"""Repairs of a ledger in which statement files sent twice were posted twice."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysettle.functions.money import MONEY
from paysettle.operators import ledger, merge, statements as st
from paysettle.plans.statements import Posted
from paysettle.sources.store import RunStore


@dataclass
class TakenBack:
    report: DataFrame  # one row per receipt taken back
    ledger: Posted     # the ledger as if no duplicate had been posted


def take_back_duplicates(posted: Posted, store: RunStore) -> TakenBack:
    """Take back the receipts of duplicate files and reopen the invoices that they paid.

    A file is a duplicate when an earlier one has the same total and line count, whatever the
    status of either.  Receipts of other files keep what they paid.  The receipts taken back
    and their allocations leave the ledger, so a second run finds nothing to take back.
    """
    flags = st.flag_duplicate_files(st.file_fingerprints(posted.payment_files, posted.payments, status=None))
    duplicates = store.write("duplicate_files", flags.filter("duplicate").select("file_id", "duplicate_of"))
    wrong = store.write("receipts_taken_back", posted.receipts.join(duplicates, "file_id"))
    undone = store.write("allocations_taken_back", posted.allocations.join(wrong.select("caxact"), "caxact", "left_semi"))

    changes = store.write_many({
        "invoices_reopened": ledger.apply_invoice_changes(posted.invoices, undone.withColumn("allocated", -F.col("allocated"))),
        "balances_raised": ledger.apply_balance_changes(posted.accounts, wrong.withColumn("cachkamt", -F.col("cachkamt")))})
    reopened = undone.groupBy("caxact").agg(F.sum("allocated").alias("reopened"))
    report = wrong.join(reopened, "caxact", "left").select(
        "file_id", "line_num", "duplicate_of", "customer_id", F.col("cachkamt").cast(MONEY).alias("amount"),
        F.coalesce("reopened", F.lit(0)).cast(MONEY).alias("reopened"))
    marked = duplicates.select("file_id", F.lit("10").alias("file_status"))
    return TakenBack(report, Posted(
        outcomes=posted.outcomes.join(wrong.select("file_id", "line_num"), ["file_id", "line_num"], "left_anti"),
        payments=posted.payments,
        payment_files=merge._upsert(posted.payment_files, marked, ["file_id"], ["file_status"]),
        receipts=posted.receipts.join(wrong.select("caxact"), "caxact", "left_anti"),
        allocations=posted.allocations.join(wrong.select("caxact"), "caxact", "left_anti"),
        invoices=merge.merge_invoices(posted.invoices, changes["invoices_reopened"], posted.invoices.limit(0)),
        accounts=merge.merge_accounts(posted.accounts, changes["balances_raised"])))
