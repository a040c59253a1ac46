"""The bank reply settlement job.

All pending replies are settled in one run: verdicts first, failed and refused files
are removed, then receipts are numbered, allocated oldest invoice first and the rest
booked as advances.  Intermediate tables are written to the run's store, which cuts
the lineage where several outputs reuse one result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysettle.functions.money import MONEY
from paysettle.functions.sequences import number_rows
from paysettle.operators import ledger, merge, responses as rs
from paysettle.operators.versions import gl_currency
from paysettle.sources.store import RunStore
from paysettle.sources.tables import Tables

DEFAULT_AS_OF = "2027-01-04 09:00:00"
SETTLED_COLUMNS = ["file_id", "line_num", "customer_id", "amount", "amount_paid", "err_id", "status", "outcome"]


def reply_verdicts(t: Tables, store: RunStore | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Admission, parsed replies, detail lines and one verdict per landed reply file.

    A reply whose admission fails keeps that verdict; an admitted one gets its
    validation verdict, or ``no_currency`` when the ledger currency is not exactly one.
    With a store, the parsed replies (one row per admitted file) are written once and
    every later step reads them instead of decoding the files again.
    """
    admitted = rs.admit_response_files(t.landed_files, t.card_requests, t.card_products)
    parsed = rs.parse_reply_files(admitted)
    if store is not None:
        parsed = store.write("parsed_replies", parsed)
    details = rs.read_response_files(parsed)
    return admitted, parsed, details, _judge(admitted, parsed, details, t.card_request_lines, t.currency_versions)


def _judge(admitted: DataFrame, parsed: DataFrame, details: DataFrame, request_lines: DataFrame,
           currency_versions: DataFrame) -> DataFrame:
    """The verdict of each reply: of its admission, else of the ledger currency, else of its content."""
    checked = rs.validate_response_files(parsed, details, request_lines).select(
        "file_id", F.col("verdict").alias("_vverdict"), F.col("code").alias("_vcode"),
        "total_mismatch", "declared", "footer_total")
    currencies = gl_currency(currency_versions).agg(F.count(F.lit(1)).alias("_currencies"))
    # An ungrouped count: one row.
    joined = (admitted.join(checked, "file_id", "left").crossJoin(F.broadcast(currencies)))
    validated = F.col("verdict") == "admitted"
    verdict = (F.when(~validated, F.col("verdict"))
               .when(F.col("_currencies") != 1, F.lit("no_currency"))
               .otherwise(F.col("_vverdict")))
    code = (F.when(~validated, F.col("code"))
            .when(F.col("_currencies") != 1, F.lit(None))
            .otherwise(F.col("_vcode"))).cast("int")
    return joined.select(
        "path", "finame", "file_id", verdict.alias("verdict"), code.alias("code"),
        F.when(validated, F.coalesce(F.col("total_mismatch"), F.lit(False))).otherwise(F.lit(False))
        .alias("total_mismatch"),
        "declared", "footer_total")


@dataclass
class Settlement:
    verdicts: DataFrame
    settled: DataFrame
    receipts: DataFrame
    allocations: DataFrame
    invoice_changes: DataFrame
    advances: DataFrame
    balances: DataFrame
    cash_details: DataFrame
    closed: DataFrame
    store: RunStore


def settle_responses(t: Tables, store: RunStore, as_of: str = DEFAULT_AS_OF,
                     base_caxact: DataFrame | None = None) -> Settlement:
    """Settle every pending reply and write every output to ``store``.

    Tables written: ``parsed_replies``, ``reply_verdicts`` (code per reply file),
    ``settled_lines``, ``cash_receipts``, ``allocations``, ``invoice_changes``,
    ``advances``, ``balance_changes``, ``cash_details`` and ``closed_requests``.  They
    are the run's changes; ``next_state`` applies them to the stored tables, and
    ``merge_ledger_changes`` writes the merged invoices.
    """
    _, parsed, details, verdicts = reply_verdicts(t, store)
    verdicts = store.write("reply_verdicts", verdicts)
    return _post(t, store, verdicts, verdicts.filter(F.col("verdict") == "ok"), details, as_of, base_caxact)


def _post(t: Tables, store: RunStore, verdicts: DataFrame, sound: DataFrame, details: DataFrame, as_of: str,
          base_caxact: DataFrame | None = None, turns: DataFrame | None = None) -> Settlement:
    """Settle the requests of the ``sound`` replies: decide each line, then receipts, invoices and advances.

    Receipts take their turn by request id, or by the ``turn`` that ``turns`` gives a request.
    """
    out = store.write_many({
        "settled_lines": rs.reconcile_response(t.card_request_lines, rs.winning_details(details), sound.select("file_id")),
        "closed_requests": rs.close_response_files(t.card_requests, sound)})
    settled, closed = out["settled_lines"], out["closed_requests"]
    in_turn = settled if turns is None else settled.join(turns, "file_id")
    receipts = store.write("cash_receipts", ledger.build_cash_receipts(
        in_turn, t.card_requests, t.card_products, as_of, base_caxact, "file_id" if turns is None else "turn"))
    out = store.write_many({
        "allocations": ledger.allocate_fifo(receipts, t.invoices, (5, 8), keep_zero=True),
        "balance_changes": ledger.apply_balance_changes(t.billing_accounts, receipts)})
    allocations, balances = out["allocations"], out["balance_changes"]
    base_ohxact = t.invoices.agg(F.max("ohxact"))
    out = store.write_many({
        "invoice_changes": ledger.apply_invoice_changes(t.invoices, allocations),
        "advances": ledger.book_advances(receipts, allocations, as_of, base_ohxact)})
    invoice_changes, advances = out["invoice_changes"], out["advances"]
    currency = gl_currency(t.currency_versions)
    cash_details = store.write("cash_details", ledger.build_cash_details(
        allocations, advances, receipts, t.invoices, currency, as_of))
    return Settlement(verdicts, settled, receipts, allocations, invoice_changes, advances, balances,
                      cash_details, closed, store)


def settle_deliveries(t: Tables, deliveries: DataFrame, store: RunStore,
                      as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, Settlement]:
    """Settle replies that may arrive several times (delivery_id, received, finame, content).

    Every delivery is judged on its own, as if its request were still open.  In order of
    arrival, the first sound one settles the request, and later ones are refused.  Receipts
    are numbered in that order, so invoices are paid as if the deliveries had been handled
    one after the other.  Returns the verdicts by delivery and the settlement.
    """
    matched = rs.match_replies(deliveries, t.card_requests, t.card_products)
    # While replies are read and judged, a delivery's own id stands for the file id.
    matched = store.write("matched", matched.withColumnRenamed("file_id", "request_id")
                          .withColumn("file_id", F.col("delivery_id")).withColumn("path", F.col("finame")))
    parsed = store.write("parsed_deliveries", rs.parse_reply_files(matched))
    details = rs.read_response_files(parsed)
    known = matched.select("delivery_id", "received", "request_id", F.col("file_id"))
    listed = (details.select("file_id", "line_num").distinct().join(known.select("file_id", "request_id"), "file_id")
              .select(F.col("file_id").alias("delivery"), F.col("request_id").alias("file_id"), "line_num")
              .join(t.card_request_lines, ["file_id", "line_num"]).select(F.col("delivery").alias("file_id"), "line_num", "amount"))
    judged = (_judge(matched, parsed, details, listed, t.currency_versions).join(known, "file_id")
              .drop("file_id").withColumnRenamed("request_id", "file_id"))
    verdicts = store.write("delivery_verdicts", rs.first_sound_deliveries(judged))
    sound = verdicts.filter("verdict = 'ok'")
    turns = number_rows(sound.select("received", "delivery_id", "file_id"), ["received", "delivery_id"], "turn")
    settling = (details.withColumnRenamed("file_id", "delivery_id")
                .join(sound.select("delivery_id", "file_id"), "delivery_id").drop("delivery_id"))
    return verdicts, _post(t, store, verdicts, sound, settling, as_of, turns=turns.select("file_id", "turn"))


def next_state(t: Tables, s: Settlement) -> Tables:
    """The tables as they stand after a settlement run: keyed merges of its changes."""
    return t.with_tables(invoices=merge.merge_invoices(t.invoices, s.invoice_changes, s.advances),
                         billing_accounts=merge.merge_accounts(t.billing_accounts, s.balances),
                         card_request_lines=merge.merge_request_lines(t.card_request_lines, s.settled),
                         card_requests=merge.merge_requests(t.card_requests, s.closed))


def merge_ledger_changes(t: Tables, s: Settlement) -> DataFrame:
    """Write the invoices table after the run to the run's store and return it.

    The merged table goes to a new folder, so the stored table it was read from is
    never overwritten while a plan reads it; it becomes current once written.
    """
    return s.store.write("invoices", merge.merge_invoices(t.invoices, s.invoice_changes, s.advances))


def _settle(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> tuple[Tables, Settlement]:
    t = Tables(spark, root)
    return t, settle_responses(t, RunStore.fresh(spark, "settle"), as_of)


def run_settle_responses(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Settle every pending reply landed in ``root``'s files; one row per settled line."""
    _, s = _settle(spark, root, as_of)
    return s.settled.select(*SETTLED_COLUMNS)


def run_settle_redelivered_replies(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What became of every delivered reply, and of the money of those that settled their request."""
    t = Tables(spark, root)
    verdicts, s = settle_deliveries(t, t.reply_deliveries, RunStore.fresh(spark, "redelivered"), as_of)
    lines = s.settled.groupBy("file_id").agg(F.count_if(F.col("outcome") == "paid").alias("paid_lines"),
                                             F.count_if(F.col("outcome") == "declined").alias("declined_lines"))
    money = (ledger.receipt_remainders(s.receipts, s.allocations).groupBy("file_id")
             .agg(F.sum("cachkamt").alias("paid"), F.sum(F.greatest("remainder", F.lit(0))).alias("advance")))
    settled = lines.join(money, "file_id", "left").withColumn("verdict", F.lit("ok"))
    return (verdicts.join(settled, ["file_id", "verdict"], "left").select(
        "delivery_id", "finame", "file_id", "verdict", "code",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("paid_lines", "declined_lines")],
        *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("paid", "advance")]))


def request_trail(request_text: DataFrame, s: Settlement, parsed: DataFrame) -> DataFrame:
    """Each line of the request files with the bank's answer to it and what became of the debit.

    ``request_text`` holds the rendered files (file_id, line_no, text).  Money is in major
    units and 0.00 for declined debits; header and footer have none.
    """
    last = request_text.groupBy("file_id").agg(F.max("line_no").alias("_last"))
    part = F.when(F.col("line_no") == 1, "header").when(F.col("line_no") == F.col("_last"), "footer").otherwise("debit")
    lines = (request_text.join(last, "file_id").withColumn("part", part)
             .withColumn("line_num", F.when(F.col("part") == "debit", F.col("line_no") - 1)))
    answers = rs.reply_texts(parsed).withColumn("line_num", F.coalesce("line_num", F.lit(0)))
    money = (ledger.receipt_remainders(s.receipts, s.allocations)
             .select("file_id", "line_num", (F.col("cachkamt") - F.col("remainder")).alias("allocated"),
                     F.col("remainder").alias("advance")))
    debits = s.settled.select("file_id", "line_num", "customer_id", "outcome", "err_id").join(money, ["file_id", "line_num"], "left")
    amounts = [F.when(F.col("part") == "debit", F.coalesce(c, F.lit(0))).cast(MONEY).alias(c) for c in ("allocated", "advance")]
    return (lines.withColumn("_answer", F.coalesce("line_num", F.lit(0)))
            .join(answers.withColumnRenamed("line_num", "_answer"), ["file_id", "part", "_answer"], "left")
            .join(debits, ["file_id", "line_num"], "left")
            .select("file_id", F.col("line_no").cast("bigint").alias("line_no"), F.col("text").alias("request_text"), "reply_text",
                    "customer_id", "outcome", "err_id", *amounts))


def run_admit_response_files(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rs.admit_response_files(t.landed_files, t.card_requests, t.card_products) \
        .select("path", "finame", "file_id", "pm_id", "verdict", "code")


def _parsed(spark: SparkSession, root: str, name: str) -> tuple[Tables, DataFrame]:
    """Admitted replies parsed once and written to a fresh run store."""
    t = Tables(spark, root)
    parsed = rs.parse_reply_files(rs.admit_response_files(t.landed_files, t.card_requests, t.card_products))
    return t, RunStore.fresh(spark, name).write("parsed_replies", parsed)


def run_read_response_files(spark: SparkSession, root: str) -> DataFrame:
    return rs.read_response_files(_parsed(spark, root, "read-replies")[1])


def run_validate_response_files(spark: SparkSession, root: str) -> DataFrame:
    t, parsed = _parsed(spark, root, "validate-replies")
    return rs.validate_response_files(parsed, rs.read_response_files(parsed), t.card_request_lines) \
        .select("file_id", "verdict", "code", "total_mismatch")


def run_reply_file_verdicts(spark: SparkSession, root: str) -> DataFrame:
    verdicts = reply_verdicts(Tables(spark, root), RunStore.fresh(spark, "reply-verdicts"))[3]
    return verdicts.select("path", "finame", "file_id", "verdict", "code", "total_mismatch")


def run_pending_replies(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Request files still waiting for the bank's reply on the run day."""
    t = Tables(spark, root)
    return rs.pending_replies(t.card_requests, t.landed_files, t.card_products, as_of)


def run_gl_currency(spark: SparkSession, root: str) -> DataFrame:
    return gl_currency(Tables(spark, root).currency_versions)


def run_reconcile_response(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    _, _, details, verdicts = reply_verdicts(t, RunStore.fresh(spark, "reconcile"))
    ok = verdicts.filter(F.col("verdict") == "ok").select("file_id")
    return rs.reconcile_response(t.card_request_lines, rs.winning_details(details), ok) \
        .select("file_id", "line_num", "customer_id", "amount", "outcome", "amount_paid", "err_id", "status")


def run_build_cash_receipts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _settle(spark, root, as_of)[1].receipts


def run_apply_balance_changes(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _settle(spark, root, as_of)[1].balances


def run_allocate_fifo(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _settle(spark, root, as_of)[1].allocations


def run_apply_invoice_changes(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _settle(spark, root, as_of)[1].invoice_changes


def run_book_advances(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _settle(spark, root, as_of)[1].advances


def run_build_cash_details(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _settle(spark, root, as_of)[1].cash_details


def run_close_response_files(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _settle(spark, root, as_of)[1].closed


def run_merge_ledger_changes(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The invoices after one settlement run; merging the same run again changes nothing."""
    t, s = _settle(spark, root, as_of)
    merged = merge_ledger_changes(t, s)
    return merge.merge_invoices(merged, s.invoice_changes, s.advances)
