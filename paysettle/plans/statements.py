"""The cash statement jobs: ingest, check, identify payers, post, and the whole flow.

State between jobs is a pair of tables, payment files and customer payments, plus
the ledger tables.  Each job returns the next state; the composed flow writes every
intermediate state to the run's store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysettle.functions.money import MONEY
from paysettle.operators import identity, ingest as ig, layouts as lay, ledger, merge, posting, rejects, statements as st
from paysettle.operators.versions import gl_currency
from paysettle.sources.store import RunStore
from paysettle.sources.tables import Tables

DEFAULT_AS_OF = "2027-01-04 09:00:00"
PAYMENT_COLUMNS = ["file_id", "line_num", "amount", "phone_number", "custcode", "customer_id", "processed",
                   "err_message"]
FILE_COLUMNS = ["file_id", "file_name", "entdate", "gl_code", "file_status"]


@dataclass
class Ingested:
    files: DataFrame          # statement files found, with layout (discover)
    records: DataFrame        # one narrow row per line: header/detail flags and cut fields
    headers: DataFrame        # header lines with file ids
    quarantine: DataFrame     # every detail with its reason (NULL when accepted)
    payment_files: DataFrame  # accepted headers, status 00
    payments: DataFrame       # accepted details
    summary: DataFrame        # per-file load log


def statement_records(landed: DataFrame, cash_root: str = ig.CASH_ROOT,
                      layouts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Discovered files and one narrow row per statement line.

    The raw text is dropped right after the fields are cut, so later stages move only
    flags and fields.  With ``layouts``, each source's layout is its row there.
    """
    if layouts is not None:
        files = ig.discover_statement_files(landed, lay.layout_sources(layouts), cash_root)
        return files, lay.statement_records(lay.read_lines(files))
    files = ig.discover_statement_files(landed, root=cash_root)
    return files, ig.statement_records(ig.classify_statement_records(ig.read_statement_lines(files)))


def ingest_statements(landed: DataFrame, as_of: str = DEFAULT_AS_OF, store: RunStore | None = None,
                      existing_files: DataFrame | None = None,
                      order: tuple[str, ...] = ("path", "line_no"), cash_root: str = ig.CASH_ROOT,
                      layouts: DataFrame | None = None) -> Ingested:
    """Load every landed statement: payment files, payments, quarantine and load log.

    Statements are the files under ``cash_root``, in ``<territory>/<source>/`` folders.
    With a store, the line records and each output table are written there (tables
    ``statement_records``, ``quarantine``, ``payment_files``, ``customer_payments``,
    ``load_log``, ``rejected_headers``).  ``layouts`` describes the sources as table rows.
    """
    files, records = statement_records(landed, cash_root, layouts)
    if store is not None:
        records = store.write("statement_records", records)
    headers = ig.extract_file_headers(records, as_of)
    # Numbering saves the headers with a reliable checkpoint, so they are not recomputed.
    headers = ig.assign_file_ids(headers, existing_files, order)
    details = records.filter(F.col("is_detail")).select("path", "line_no", "line_num", "custcode",
                                                        "phone_number", "amount", "error")
    linked = ig.link_payments_to_files(details, headers)
    quarantine = ig.quarantine_bad_payments(linked, headers)
    if store is not None:
        quarantine = store.write("quarantine", quarantine)
    payment_files = (ig.header_rejections(headers).filter(F.col("reason").isNull())
                     .select(*FILE_COLUMNS, "path", "line_no", "source", "modification_time"))
    payments = quarantine.filter(F.col("reason").isNull()).select(
        "file_id", "line_num", "amount", "phone_number", "custcode",
        F.lit(None).cast("bigint").alias("customer_id"), F.lit(None).cast("string").alias("processed"),
        F.lit(None).cast("string").alias("err_message"), "path", "line_no")
    summary = ig.load_summary(files, records, headers, quarantine)
    if store is not None:
        out = store.write_many({
            "payment_files": payment_files, "customer_payments": payments, "load_log": summary,
            "rejected_headers": ig.header_rejections(headers).filter(F.col("reason").isNotNull())})
        payment_files, payments, summary = out["payment_files"], out["customer_payments"], out["load_log"]
    return Ingested(files, records, headers, quarantine, payment_files, payments, summary)


@dataclass
class Checked:
    report: DataFrame
    payment_files: DataFrame
    fingerprints: DataFrame


def check_statements(payment_files: DataFrame, payments: DataFrame, earlier: DataFrame | None = None) -> Checked:
    """Mark files in ``00`` as checked or as duplicates of an earlier file.

    ``earlier`` holds the fingerprints of files checked in earlier runs.
    """
    fingerprints = st.file_fingerprints(payment_files, payments)
    flags = st.flag_duplicate_files(fingerprints if earlier is None else fingerprints.unionByName(earlier))
    advanced = st.advance_file_status(payment_files, flags, payments.filter(F.lit(False)))
    report = (advanced.join(fingerprints, "file_id", "left")
              .select("file_id", "file_name", "amount_sum", "line_count", "file_status", "description",
                      F.when(F.col("file_status") == "10", F.col("duplicate_of")).alias("duplicate_of")))
    return Checked(report, advanced.drop("description", "duplicate_of"), fingerprints)


@dataclass
class Posted:
    outcomes: DataFrame       # one row per attempted payment
    payments: DataFrame       # next state of customer payments
    payment_files: DataFrame  # next state of payment files
    receipts: DataFrame
    allocations: DataFrame
    invoices: DataFrame
    accounts: DataFrame


def post_statements(payment_files: DataFrame, payments: DataFrame, invoices: DataFrame, accounts: DataFrame,
                    as_of: str = DEFAULT_AS_OF, store: RunStore | None = None, prefix: str = "",
                    base_caxact: DataFrame | None = None, currency: DataFrame | None = None) -> Posted:
    """Post identified payments of checked files and record every outcome.

    Receipts of kind payment are allocated to the customer's open ``IN`` invoices of any
    type, oldest first; advances allocate nothing.  Invoice and balance changes are
    written as change tables and the returned invoices and accounts are their keyed
    merges; payments are marked processed and files with no pending line move to ``02``.
    With a store and the ledger ``currency``, the allocations' detail rows are written as
    ``cash_details``.
    """
    def keep(name, df):
        return store.write(prefix + name, df) if store is not None else df

    postable = posting.select_postable_payments(payment_files, payments)
    split = keep("responsibility", posting.split_by_responsibility(postable, accounts))
    accepted = split.filter(F.col("accepted"))
    open_totals = posting.customers_with_open_invoices(invoices)
    classified = posting.classify_payments(accepted, open_totals)
    receipts = keep("cash_receipts", posting.post_cash_payments(classified, as_of, base_caxact))
    allocations = ledger.allocate_fifo(receipts.filter(F.col("kind") == "payment"), invoices, types=None,
                                       keep_zero=False)
    balances = ledger.apply_balance_changes(accounts, receipts)
    recorded = posting.record_payment_outcomes(postable, split, receipts)
    if store is not None:
        out = store.write_many({prefix + "allocations": allocations, prefix + "balance_changes": balances,
                                prefix + "payment_outcomes": recorded})
        allocations, balances, recorded = (out[prefix + "allocations"], out[prefix + "balance_changes"],
                                           out[prefix + "payment_outcomes"])
    changes = ledger.apply_invoice_changes(invoices, allocations)
    kinds = receipts.select("file_id", "line_num", "kind")
    outcome = (F.when(~F.col("accepted"), F.lit("rejected"))
               .when(F.col("kind").isNotNull(), F.col("kind"))
               .otherwise(F.lit("refused")))
    outcomes = (postable.join(split.select("file_id", "line_num", "accepted"), ["file_id", "line_num"])
                .join(kinds, ["file_id", "line_num"], "left")
                .join(recorded.select("file_id", "line_num", "processed", "err_message"), ["file_id", "line_num"])
                .select("file_id", "line_num", "customer_id", "amount", outcome.alias("outcome"),
                        "processed", "err_message"))
    new_payments = merge._upsert(payments, recorded, ["file_id", "line_num"], ["processed", "err_message"])
    if store is not None:
        frames = {"invoice_changes": changes, "customer_payments": new_payments, "posting_outcomes": outcomes}
        if currency is not None:
            frames["cash_details"] = ledger.build_cash_details(allocations, None, receipts, invoices, currency, as_of)
        out = store.write_many({prefix + name: frame for name, frame in frames.items()})
        changes, new_payments, outcomes = (out[prefix + "invoice_changes"], out[prefix + "customer_payments"],
                                           out[prefix + "posting_outcomes"])
    new_invoices = merge.merge_invoices(invoices, changes, invoices.limit(0))
    new_accounts = merge.merge_accounts(accounts, balances)
    flags = payment_files.limit(0).select("file_id", F.lit(None).cast("boolean").alias("duplicate"),
                                          F.lit(None).cast("bigint").alias("duplicate_of"))
    new_files = st.advance_file_status(payment_files, flags, new_payments).drop("description", "duplicate_of")
    if store is not None:
        new_files = store.write(prefix + "payment_files", new_files)
    return Posted(outcomes, new_payments, new_files, receipts, allocations, new_invoices, new_accounts)


@dataclass
class Resolved:
    report: DataFrame
    payments: DataFrame


def resolve(payments: DataFrame, accounts: DataFrame, services: DataFrame) -> Resolved:
    resolved = identity.resolve_payers(payments, accounts, services)
    return Resolved(resolved, resolved.drop("matched_by", "ambiguous"))


# ---- composed flows -------------------------------------------------------------------

def _loaded(spark: SparkSession, root: str, as_of: str, name: str):
    t = Tables(spark, root)
    store = RunStore.fresh(spark, name)
    loaded = ingest_statements(t.landed_files, as_of, store)
    return t, store, loaded


def _checked(spark: SparkSession, root: str, as_of: str, name: str):
    t, store, loaded = _loaded(spark, root, as_of, name)
    checked = check_statements(loaded.payment_files, loaded.payments)
    out = store.write_many({"checked_payment_files": checked.payment_files, "check_report": checked.report})
    return t, store, loaded, out["checked_payment_files"], out["check_report"]


def _resolved(spark: SparkSession, root: str, as_of: str, name: str):
    t, store, loaded, files, _ = _checked(spark, root, as_of, name)
    resolved = resolve(loaded.payments, t.billing_accounts, t.contract_services)
    report = store.write("resolved_payments", resolved.report)
    return t, store, loaded, files, report


def statements_to_ledger(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF):
    """Ingest, check, identify, post and advance statuses; returns the store and reports."""
    t, store, loaded, files, resolved = _resolved(spark, root, as_of, "statements-to-ledger")
    payments = resolved.drop("matched_by", "ambiguous")
    posted = post_statements(files, payments, t.invoices, t.billing_accounts, as_of, store, "posted_",
                             currency=gl_currency(t.currency_versions))
    return t, store, loaded, posted


def run_statements_to_ledger(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Where each statement file ended after the whole cash flow, with its counts."""
    _, _, loaded, posted = statements_to_ledger(spark, root, as_of)
    per_file = posted.payments.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("customer_id").isNull()).alias("unidentified"))
    outcome = posted.outcomes.groupBy("file_id").agg(
        F.count_if(F.col("outcome").isin("payment", "advance")).alias("posted"),
        F.count_if(F.col("outcome").isin("rejected", "refused")).alias("rejected"),
        F.sum(F.when(F.col("outcome").isin("payment", "advance"), F.col("amount"))).alias("_amt"))
    z = F.lit(0).cast("bigint")
    return (posted.payment_files.select("file_id", "file_name", "file_status")
            .join(per_file, "file_id", "left").join(outcome, "file_id", "left")
            .select("file_id", "file_name", "file_status",
                    F.coalesce("lines", z).alias("lines"), F.coalesce("posted", z).alias("posted"),
                    F.coalesce("rejected", z).alias("rejected"), F.coalesce("unidentified", z).alias("unidentified"),
                    F.coalesce(F.col("_amt"), F.lit(0)).cast(MONEY).alias("posted_amount")))


def run_post_until_settled(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Repeat identification, posting and status moves until a round changes nothing.

    Each round's state is written to the store, so the loop's lineage stays one round
    deep; the change test counts changed rows with a join, not on the driver.
    """
    t, store, loaded, files, _ = _checked(spark, root, as_of, "post-until-settled")
    payments, invoices, accounts = loaded.payments, t.invoices, t.billing_accounts
    rounds = 0
    base_caxact = None
    while True:
        rounds += 1
        resolved = resolve(payments, accounts, t.contract_services).payments
        posted = post_statements(files, resolved, invoices, accounts, as_of, store, f"round{rounds}_", base_caxact,
                                 gl_currency(t.currency_versions))
        changed_payments = _changed(payments, posted.payments, ["file_id", "line_num"], ["customer_id", "processed"])
        changed_files = _changed(files, posted.payment_files, ["file_id"], ["file_status"])
        highest = F.max("caxact").alias("caxact")
        receipts = posted.receipts.select("caxact")
        base_caxact = (receipts if base_caxact is None else receipts.unionByName(base_caxact)).agg(highest)
        payments, files, invoices, accounts = posted.payments, posted.payment_files, posted.invoices, posted.accounts
        if changed_payments == 0 and changed_files == 0:
            break
    pending = payments.groupBy("file_id").agg(F.count_if(F.col("processed").isNull()).alias("pending"))
    return (files.select("file_id", "file_status").join(pending, "file_id", "left")
            .select("file_id", "file_status", F.lit(rounds).cast("bigint").alias("rounds"),
                    F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending")))


def _changed(before: DataFrame, after: DataFrame, keys: list[str], cols: list[str]) -> int:
    """Number of rows whose columns differ between two states (NULL-safe)."""
    a = after.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in cols])
    diff = F.lit(False)
    for c in cols:
        diff = diff | ~F.col(c).eqNullSafe(F.col(f"_a_{c}"))
    return before.select(*keys, *cols).join(a, keys, "full").filter(diff).count()


# ---- single steps ----------------------------------------------------------------------

def run_discover_statement_files(spark: SparkSession, root: str) -> DataFrame:
    return ig.discover_statement_files(Tables(spark, root).landed_files).select(
        "path", "source", "file_name", "layout", "digit", "gl_code", "skipped")


def run_read_statement_lines(spark: SparkSession, root: str) -> DataFrame:
    files = ig.discover_statement_files(Tables(spark, root).landed_files)
    return ig.read_statement_lines(files).select("path", "line_no", "text")


def run_classify_statement_records(spark: SparkSession, root: str) -> DataFrame:
    files = ig.discover_statement_files(Tables(spark, root).landed_files)
    return ig.classify_statement_records(ig.read_statement_lines(files)).select(
        "path", "line_no", "is_header", "is_detail")


def _classified(spark: SparkSession, root: str) -> DataFrame:
    files = ig.discover_statement_files(Tables(spark, root).landed_files)
    return ig.classify_statement_records(ig.read_statement_lines(files))


def run_extract_file_headers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return ig.extract_file_headers(_classified(spark, root), as_of).select(
        "path", "line_no", "file_name", "entdate", "gl_code", "file_status")


def run_extract_payments_center(spark: SparkSession, root: str) -> DataFrame:
    return ig.extract_payments_center(_classified(spark, root))


def run_extract_payments_east(spark: SparkSession, root: str) -> DataFrame:
    return ig.extract_payments_east(_classified(spark, root))


def run_assign_file_ids(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    headers = ig.extract_file_headers(_classified(spark, root), as_of)
    return ig.assign_file_ids(headers).select("file_id", "path", "line_no", "file_name", "entdate", "gl_code",
                                              "file_status")


def run_link_payments_to_files(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    loaded = ingest_statements(t.landed_files, as_of, RunStore.fresh(spark, "link"))
    details = loaded.records.filter(F.col("is_detail"))
    return ig.link_payments_to_files(
        details.select("path", "line_no", "line_num", "custcode", "phone_number", "amount", "error"),
        loaded.headers).select("file_id", "path", "line_no", "line_num", "custcode", "phone_number", "amount",
                               "error")


def run_quarantine_bad_payments(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    _, _, loaded = _loaded(spark, root, as_of, "quarantine")
    return loaded.quarantine.select("path", "line_no", "file_id", "line_num", "reason")


def run_load_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    _, _, loaded = _loaded(spark, root, as_of, "load-summary")
    return loaded.summary


def run_ingest_statements(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    _, _, loaded = _loaded(spark, root, as_of, "ingest")
    return loaded.payments.select(*PAYMENT_COLUMNS)


def run_file_fingerprints(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    _, _, loaded = _loaded(spark, root, as_of, "fingerprints")
    return st.file_fingerprints(loaded.payment_files, loaded.payments)


def run_flag_duplicate_files(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    _, _, loaded = _loaded(spark, root, as_of, "duplicates")
    return st.flag_duplicate_files(st.file_fingerprints(loaded.payment_files, loaded.payments))


def run_check_statements(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _checked(spark, root, as_of, "check")[4]


def run_advance_file_status(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One status step for the freshly loaded files: loaded to checked or duplicate."""
    _, _, loaded = _loaded(spark, root, as_of, "advance-status")
    flags = st.flag_duplicate_files(st.file_fingerprints(loaded.payment_files, loaded.payments))
    return st.advance_file_status(loaded.payment_files, flags, loaded.payments).select(
        "file_id", "file_status", "description")


def run_match_by_custcode(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t, _, loaded = _loaded(spark, root, as_of, "match-code")
    return identity.match_by_custcode(loaded.payments, t.billing_accounts)


def run_match_by_phone(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t, _, loaded = _loaded(spark, root, as_of, "match-phone")
    return identity.match_by_phone(loaded.payments, t.contract_services)


def run_resolve_payers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    report = _resolved(spark, root, as_of, "resolve")[4]
    return report.select("file_id", "line_num", "custcode", "phone_number", "customer_id", "matched_by",
                         "ambiguous")


def _post_inputs(spark: SparkSession, root: str, as_of: str, name: str):
    t, store, loaded, files, resolved = _resolved(spark, root, as_of, name)
    return t, store, files, resolved.drop("matched_by", "ambiguous")


def run_select_postable_payments(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    _, _, files, payments = _post_inputs(spark, root, as_of, "postable")
    return posting.select_postable_payments(files, payments)


def run_split_by_responsibility(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t, _, files, payments = _post_inputs(spark, root, as_of, "responsibility")
    return posting.split_by_responsibility(posting.select_postable_payments(files, payments), t.billing_accounts) \
        .select("file_id", "line_num", "customer_id", "accepted", "err_message")


def run_customers_with_open_invoices(spark: SparkSession, root: str) -> DataFrame:
    return posting.customers_with_open_invoices(Tables(spark, root).invoices)


def run_classify_payments(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t, _, files, payments = _post_inputs(spark, root, as_of, "classify")
    split = posting.split_by_responsibility(posting.select_postable_payments(files, payments), t.billing_accounts)
    return posting.classify_payments(split.filter(F.col("accepted")),
                                     posting.customers_with_open_invoices(t.invoices))


def run_post_cash_payments(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t, store, files, payments = _post_inputs(spark, root, as_of, "post-cash")
    posted = post_statements(files, payments, t.invoices, t.billing_accounts, as_of, store, "posted_",
                             currency=gl_currency(t.currency_versions))
    return posted.receipts.drop("kind")


def run_record_payment_outcomes(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t, store, files, payments = _post_inputs(spark, root, as_of, "outcomes")
    post_statements(files, payments, t.invoices, t.billing_accounts, as_of, store, "posted_",
                    currency=gl_currency(t.currency_versions))
    return store.read("posted_payment_outcomes")


def run_post_statements(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t, store, files, payments = _post_inputs(spark, root, as_of, "post")
    return post_statements(files, payments, t.invoices, t.billing_accounts, as_of, store, "posted_",
                           currency=gl_currency(t.currency_versions)).outcomes


def run_statement_cash_details(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The detail rows that link each posted statement payment to the invoices it paid."""
    t, store, files, payments = _post_inputs(spark, root, as_of, "cash-details")
    post_statements(files, payments, t.invoices, t.billing_accounts, as_of, store, "posted_",
                    currency=gl_currency(t.currency_versions))
    return store.read("posted_cash_details")


def write_bad_records(loaded: Ingested, store: RunStore, charset: Column) -> DataFrame:
    """Write a bad file per statement with rejected records, below ``bad_files``, and return the records."""
    rejected = rejects.rejected_lines(loaded.headers, loaded.quarantine)
    records = store.write("bad_records", rejects.original_records(loaded.files.filter(~F.col("skipped")), rejected, charset))
    rejects.write_bad_files(records, store.path("bad_files"))
    return records.select("path", "line_no", "reason", "text")


def run_bad_records(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The original text of every statement record that the load rejects."""
    _, store, loaded = _loaded(spark, root, as_of, "bad-records")
    return write_bad_records(loaded, store, F.lit("IBM866"))


def run_ingest_all_sources(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Payments of every source described in ``statement_layouts``, from both landing snapshots."""
    t, store = Tables(spark, root), RunStore.fresh(spark, "all-sources")
    loaded = ingest_statements(t.landed_files.unionByName(t.edge_files), as_of, store, layouts=t.statement_layouts)
    write_bad_records(loaded, store, F.col("layout.charset"))
    files = loaded.payment_files.select("file_id", "source", "gl_code")
    return loaded.payments.join(files, "file_id").select("file_id", "line_num", "source", "gl_code", "custcode",
                                                         "phone_number", "amount")


def explain_lines(loaded: Ingested) -> DataFrame:
    """What became of every line: a row per header and per detail on it, or one discard."""
    none = F.lit(None)
    return (ig.header_rejections(loaded.headers).select("path", "line_no", F.lit("header").alias("record"), "file_id",
                                                        none.cast("bigint").alias("line_num"), "reason")
            .union(loaded.quarantine.select("path", "line_no", F.lit("detail"), "file_id", "line_num", "reason"))
            .union(loaded.records.filter(~F.col("is_header") & ~F.col("is_detail")).select(
                "path", "line_no", F.lit("discard"), none.cast("bigint"), none.cast("bigint"), none.cast("string"))))


def run_statement_edge_files(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What the load makes of every line of the statements with known faults."""
    return explain_lines(ingest_statements(Tables(spark, root).edge_files, as_of, RunStore.fresh(spark, "edge-files")))


def run_unidentified_payments(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Payments left without a customer after identification, with the likely cause."""
    t, store, loaded, files, resolved = _resolved(spark, root, as_of, "unidentified")
    codes = identity.code_candidates(t.billing_accounts).select(
        identity.join_key(F.col("custcode")).alias("_code"), F.lit(True).alias("_code_known"))
    phones = identity.phone_candidates(t.contract_services).select(
        identity.join_key(F.col("dn_num")).alias("_dn"), F.lit(True).alias("_phone_known"))
    line, dn_num = F.xxhash64("file_id", "line_num"), F.concat(F.lit(identity.PHONE_PREFIX), F.col("phone_number"))
    left = (resolved.filter(F.col("customer_id").isNull() & F.col("processed").isNull())
            .withColumn("_code", identity.join_key(F.col("custcode"), line))
            .withColumn("_dn", identity.join_key(dn_num, line))
            .join(codes, "_code", "left").join(phones, "_dn", "left"))
    cause = (F.when(F.col("custcode").isNull() & F.col("phone_number").isNull(), F.lit("no_keys"))
             .when(F.col("phone_number").isNull(), F.lit("code_unknown"))
             .when(F.col("custcode").isNull(), F.lit("phone_unknown"))
             .otherwise(F.lit("both_unknown")))
    meta = loaded.payment_files.select("file_id", "file_name", "source")
    return (left.join(meta, "file_id").join(files.select("file_id", "file_status"), "file_id")
            .select("file_id", "line_num", "file_name", "source", "file_status", "custcode", "phone_number",
                    "amount", cause.alias("cause")))


def run_misdirected_phone_payments(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Payments credited by a phone number that belonged to someone else when they came in."""
    t, _, loaded, _, resolved = _resolved(spark, root, as_of, "misdirected")
    return identity.misdirected_phone_payments(resolved, loaded.payment_files, t.contract_services)
