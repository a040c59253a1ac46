"""The card debit request job.

For one product, or for every product in one pass: find who owes at least the
threshold, register the next request file of the day, number its lines, store the
header with its control totals and write the text file the bank receives.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysettle.operators import requests as rq
from paysettle.sources.files import write_text_files
from paysettle.sources.store import RunStore
from paysettle.sources.tables import Tables

DEFAULT_AS_OF = "2027-01-04 09:00:00"
DEFAULT_THRESHOLD = Decimal("100.00")

REQUEST_LINE_COLUMNS = ["file_id", "line_num", "customer_id", "cardnum", "amount", "entdate",
                        "amount_paid", "err_id", "status"]


def debits(t: Tables, pm_id: int | None = 1, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Who owes at least ``threshold`` and how much, per product (pm_id, customer_id, cardnum)."""
    eligible = rq.eligible_card_customers(t.billing_accounts, t.payment_methods, t.card_products, pm_id)
    balances = rq.open_balance(eligible, t.invoices)
    amounts = rq.add_unbilled(balances, t.billing_accounts)
    return rq.select_debits(amounts, threshold)


def new_request(t: Tables, pm_id: int | None = 1, threshold=DEFAULT_THRESHOLD,
                as_of: str = DEFAULT_AS_OF, selected: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Headers and lines of the new request files, before anything is stored.

    A product registers a file only when somebody qualifies, so it uses no file id
    otherwise; files of several products take consecutive ids in pm_id order.
    ``selected`` is the debit selection when it is already computed.
    """
    selected = debits(t, pm_id, threshold) if selected is None else selected
    products = rq._products(t.card_products, pm_id)
    serving = products.join(selected.select("pm_id").distinct(), "pm_id", "left_semi")
    headers = rq.register_request_files(t.card_requests, serving, as_of)
    lines = rq.number_request_lines(selected, headers)
    return headers, lines


@dataclass
class RequestRun:
    code: int
    headers: DataFrame
    lines: DataFrame
    files: list


def request_debits(t: Tables, store: RunStore, out_root: str, pm_id: int | None = 1,
                   threshold=DEFAULT_THRESHOLD, as_of: str = DEFAULT_AS_OF) -> RequestRun:
    """Run the request job and write its outputs.

    Writes the new lines and the headers with their control totals (tables
    ``card_requests_new`` and ``card_request_lines_new``, the rows appended to the
    stored tables) and one text file per header under ``out_root`` + the product's
    ``fbpath``.  Returns code -1 for an unknown product, 0 otherwise (also when nobody
    qualifies and no file is made), -2 for a refused negative threshold, and -3 when a
    product has debits but no request file, because its names of the day are used up; the
    store's ``refused_debits`` holds those debits, and other products go on.
    """
    if Decimal(str(threshold)) < 0:
        return RequestRun(-2, t.card_requests.limit(0), t.card_request_lines.limit(0), [])
    if pm_id is not None and rq.product(t.card_products, pm_id).isEmpty():
        return RequestRun(-1, t.card_requests.limit(0), t.card_request_lines.limit(0), [])
    # The selection feeds the headers, the numbering and the totals: compute it once.
    selected = store.write("debits", debits(t, pm_id, threshold))
    headers, lines = new_request(t, pm_id, threshold, as_of, selected)
    lines = store.write("card_request_lines_new", lines)
    headers = rq.request_control_totals(headers, lines)
    headers = store.write("card_requests_new", headers)
    folders = headers.select("fbname", "pm_id").join(
        t.card_products.select("pm_id", F.col("fbpath").alias("folder")), "pm_id")
    text = rq.render_request_file(headers, lines).join(folders, "fbname")
    files = write_text_files(text, out_root, targets=folders)
    refused = store.write("refused_debits", selected.join(headers.select("pm_id"), "pm_id", "left_anti"))
    return RequestRun(0 if refused.isEmpty() else -3, headers, lines, files)


def after_request(t: Tables, run: RequestRun) -> Tables:
    """The request tables with the new headers and lines appended."""
    return t.with_tables(card_requests=t.card_requests.unionByName(run.headers),
                         card_request_lines=t.card_request_lines.unionByName(run.lines.drop("pm_id")))


def run_request_debits(spark: SparkSession, root: str, pm_id: int = 1, threshold=DEFAULT_THRESHOLD,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Today's debit request for one product over the tables in ``root``."""
    t = Tables(spark, root)
    store = RunStore.fresh(spark, "request-debits")
    run = request_debits(t, store, store.path("bank"), pm_id, threshold, as_of)
    return run.lines.select(*REQUEST_LINE_COLUMNS)


def run_request_debits_all_products(spark: SparkSession, root: str, threshold=DEFAULT_THRESHOLD,
                                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Today's debit requests of every card product in one run."""
    t = Tables(spark, root)
    store = RunStore.fresh(spark, "request-debits-all")
    run = request_debits(t, store, store.path("bank"), None, threshold, as_of)
    names = run.headers.select("file_id", "fbname")
    return run.lines.join(names, "file_id").select("pm_id", "fbname", *REQUEST_LINE_COLUMNS)


# Single steps of the request job over the stored tables, for inspection.

def run_latest_payment_method(spark: SparkSession, root: str) -> DataFrame:
    from paysettle.operators.versions import latest_payment_method
    return latest_payment_method(Tables(spark, root).payment_methods)


def run_eligible_card_customers(spark: SparkSession, root: str, pm_id: int = 1) -> DataFrame:
    t = Tables(spark, root)
    return rq.eligible_card_customers(t.billing_accounts, t.payment_methods, t.card_products, pm_id) \
        .select("customer_id", "cardnum")


def run_open_balance(spark: SparkSession, root: str, pm_id: int = 1) -> DataFrame:
    t = Tables(spark, root)
    eligible = rq.eligible_card_customers(t.billing_accounts, t.payment_methods, t.card_products, pm_id)
    return rq.open_balance(eligible, t.invoices).select("customer_id", "cardnum", "balance")


def run_add_unbilled(spark: SparkSession, root: str, pm_id: int = 1) -> DataFrame:
    t = Tables(spark, root)
    eligible = rq.eligible_card_customers(t.billing_accounts, t.payment_methods, t.card_products, pm_id)
    return rq.add_unbilled(rq.open_balance(eligible, t.invoices), t.billing_accounts) \
        .select("customer_id", "cardnum", "amount")


def run_select_debits(spark: SparkSession, root: str, pm_id: int = 1, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    return debits(Tables(spark, root), pm_id, threshold).select("customer_id", "cardnum", "amount_minor")


def run_register_request_file(spark: SparkSession, root: str, pm_id: int = 1,
                              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return rq.register_request_file(t.card_requests, t.card_products, pm_id, as_of)


def run_number_request_lines(spark: SparkSession, root: str, pm_id: int = 1, threshold=DEFAULT_THRESHOLD,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    selected = debits(t, pm_id, threshold)
    headers = rq.register_request_file(t.card_requests, t.card_products, pm_id, as_of)
    return rq.number_request_lines(selected, headers).select(*REQUEST_LINE_COLUMNS)


def run_request_control_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rq.request_control_totals(t.card_requests, t.card_request_lines) \
        .select("file_id", "fbname", "fbcount", "fbamount")


def run_write_request_file(spark: SparkSession, root: str) -> DataFrame:
    """Render every stored request file and write the files under a fresh run folder."""
    t = Tables(spark, root)
    store = RunStore.fresh(spark, "request-files")
    text = store.write("request_text", rq.render_request_file(t.card_requests, t.card_request_lines))
    folders = t.card_requests.select("fbname", "pm_id").join(
        t.card_products.select("pm_id", F.col("fbpath").alias("folder")), "pm_id")
    write_text_files(text.join(folders, "fbname"), store.path("bank"))
    return text
