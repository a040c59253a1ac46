"""Report jobs over the stored tables: card audits and request line status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysettle.operators import reports as rp
from paysettle.operators.recovery import declined_debit_recovery
from paysettle.operators.versions import latest_contract_contact
from paysettle.plans import statements
from paysettle.sources.tables import Tables

REPORT_COLUMNS = ["line_num", "custcode", "customer_name", "cardnum", "amount", "amount_paid",
                  "err_id", "err_desc", "status"]


def run_latest_contract_contact(spark: SparkSession, root: str) -> DataFrame:
    return latest_contract_contact(Tables(spark, root).contacts)


def run_audit_group_wrong_card(spark: SparkSession, root: str, prgcode: str = "1") -> DataFrame:
    return run_audit_cards(spark, root, "G", prgcode)


def run_audit_card_wrong_group(spark: SparkSession, root: str, prgcode: str = "1") -> DataFrame:
    return run_audit_cards(spark, root, "O", prgcode)


def run_audit_cards(spark: SparkSession, root: str, mode: str | None = "G", prgcode: str = "1") -> DataFrame:
    t = Tables(spark, root)
    return rp.audit_cards(t.billing_accounts, t.payment_methods, t.contacts, t.card_products,
                          t.price_groups, mode, prgcode)


def run_audit_all_price_groups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.audit_all_price_groups(t.billing_accounts, t.payment_methods, t.contacts,
                                     t.card_products, t.price_groups)


def request_file_report(t: Tables, file_id: int) -> DataFrame:
    """The line report of one request file, in line order."""
    lines = t.card_request_lines.filter(F.col("file_id") == F.lit(file_id))
    return (rp.request_line_report(t.card_requests, lines, t.billing_accounts, t.contacts, t.bank_errors)
            .orderBy("line_num").select(*REPORT_COLUMNS))


def run_request_file_report(spark: SparkSession, root: str, file_id: int = 1) -> DataFrame:
    return request_file_report(Tables(spark, root), file_id)


def run_request_report_all_files(spark: SparkSession, root: str) -> DataFrame:
    """The line report of every request file, ordered by file and line.

    The sort is range-partitioned on (file_id, line_num), so one large file is spread
    over several ordered partitions instead of one task.
    """
    t = Tables(spark, root)
    return (rp.request_line_report(t.card_requests, t.card_request_lines, t.billing_accounts,
                                   t.contacts, t.bank_errors)
            .orderBy("file_id", "line_num")
            .select("file_id", *REPORT_COLUMNS))


def run_receivables_aging(spark: SparkSession, root: str, as_of: str = "2027-01-04") -> DataFrame:
    """What each customer owes by age of the open invoices."""
    t = Tables(spark, root)
    return rp.receivables_aging(t.invoices, t.billing_accounts, as_of)


def run_declined_debit_recovery(spark: SparkSession, root: str) -> DataFrame:
    """When later card debits and statement payments made up for each declined debit."""
    t, _, loaded, posted = statements.statements_to_ledger(spark, root)
    return declined_debit_recovery(t.card_request_lines, t.bank_errors, posted.receipts, loaded.payment_files)
