"""Ledger changes: receipts, oldest-first allocation, invoice and balance updates, advances.

Allocation lays each customer's open invoices end to end in ``ohxact`` order, so
invoice k covers ``[lo, hi)``, and lays the receipts out the same way as
``[plo, phi)``.  A receipt pays an invoice by the length of their overlap.  Instead of
joining every receipt of a customer with every invoice, the starts of both tilings are
merged into one ordered sequence and each start looks up the interval of the other kind
that covers it; each overlapping pair begins at exactly one such start, so the work is
linear in receipts plus invoices.  All ordered scans are blocked (see
``paysettle.functions.sequences``), so a customer owning a third of the ledger is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysettle.functions.money import MONEY, as_day, as_day_start, to_major
from paysettle.functions.sequences import LINE_BLOCK, carry_forward, number_in_blocks, running_total

CARD_RECEIPT = {"catype": 1, "careasoncode": 17, "causername": "IT", "carem": "Automatic card payment"}
ADVANCE_ACCOUNT = "9999994"
# Width, in major units, of one block of the merged allocation sequence.  Starts of one
# kind are strictly increasing, so a block holds at most 2 * width / 0.01 rows per
# customer; the per-customer block table is total amount / width rows.
POSITION_BLOCK = 10_000
# Positions on a customer's line of money: running totals in major units.
POSITION = "decimal(20,2)"


def build_cash_receipts(paid: DataFrame, requests: DataFrame, products: DataFrame,
                        as_of: str, base_caxact: DataFrame | None = None, order: str = "file_id") -> DataFrame:
    """One receipt per paid request line, numbered in (``order``, line_num) order.

    ``caxact`` continues after ``base_caxact`` (a one-row frame with the highest stored
    receipt id).  The cheque number is the reply name, the accounts are the product's.
    """
    heads = requests.select("file_id", "pm_id", F.col("finame").alias("cachknum"))
    prods = F.broadcast(products.select("pm_id", F.col("glacode").alias("caglcash"), "cagldis"))
    rows = (paid.filter(F.col("outcome") == "paid")
            .join(heads, "file_id").join(prods, "pm_id")
            .select("file_id", "line_num", "customer_id", "cachknum", "caglcash", "cagldis",
                    to_major(F.col("amount_paid")).alias("cachkamt"), F.col(order).alias("_order")))
    blocks = [F.col("_order"), F.floor(F.col("line_num") / LINE_BLOCK)]
    numbered = number_in_blocks(rows, blocks, ["line_num"], "caxact", start=1, base=base_caxact)
    return numbered.select(
        "caxact", "file_id", "line_num", "customer_id", as_day_start(as_of).alias("caentdate"),
        "cachknum", "cachkamt", "caglcash", "cagldis",
        F.lit(CARD_RECEIPT["catype"]).cast("bigint").alias("catype"),
        F.lit(CARD_RECEIPT["careasoncode"]).cast("bigint").alias("careasoncode"),
        F.lit(CARD_RECEIPT["causername"]).alias("causername"),
        F.lit(CARD_RECEIPT["carem"]).alias("carem"))


def apply_balance_changes(accounts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each paying customer's balance lowered by everything received.

    The receipt sums are partial aggregates, so a customer with many receipts is summed
    on every map task before the shuffle.
    """
    received = receipts.groupBy("customer_id").agg(F.sum("cachkamt").alias("received"))
    return (accounts.select("customer_id", F.col("cscurbalance").alias("old_balance"))
            .join(received, "customer_id")
            .select("customer_id", F.col("old_balance").cast(MONEY).alias("old_balance"),
                    F.col("received").cast(MONEY).alias("received"),
                    (F.col("old_balance") - F.col("received")).cast(MONEY).alias("new_balance")))


def open_items(invoices: DataFrame, types: Sequence[int] | None = (5, 8)) -> DataFrame:
    """Open ``IN`` invoices (positive ledger amount), optionally of some types only."""
    rows = invoices.filter((F.col("ohstatus") == "IN") & (F.col("ohopnamt_gl") > 0))
    if types is not None:
        rows = rows.filter(F.col("ohinvtype").isin(list(types)))
    return rows


def allocate_fifo(receipts: DataFrame, invoices: DataFrame, types: Sequence[int] | None = (5, 8),
                  keep_zero: bool = True) -> DataFrame:
    """Spread each receipt over its customer's open invoices, oldest first.

    One row per receipt and invoice that overlap: ``allocated`` is the overlap length,
    ``closes_invoice`` is true when this receipt reaches the invoice's end.  With
    ``keep_zero`` a receipt ending exactly where an invoice starts also gets a 0.00 row
    for that invoice, and so does a receipt of 0.00 for the invoice it falls on.
    Negative receipts allocate nothing.
    """
    least = F.col("cachkamt") >= 0 if keep_zero else F.col("cachkamt") > 0
    rcpt = receipts.filter(least).select("customer_id", "caxact", "cachkamt")
    payers = rcpt.select("customer_id").distinct()
    inv = (open_items(invoices, types).join(payers, "customer_id", "left_semi")
           .select("customer_id", "ohxact", F.col("ohopnamt_gl").alias("_amt")))
    inv = (running_total(inv, ["customer_id"], "ohxact", "_amt", "lo")
           .withColumn("lo", F.col("lo").cast(POSITION))
           .withColumn("hi", (F.col("lo") + F.col("_amt")).cast(POSITION)))
    rcpt = (running_total(rcpt, ["customer_id"], "caxact", "cachkamt", "plo")
            .withColumn("plo", F.col("plo").cast(POSITION))
            .withColumn("phi", (F.col("plo") + F.col("cachkamt")).cast(POSITION)))
    nothing, rcpt = rcpt.filter(F.col("cachkamt") == 0), rcpt.filter(F.col("cachkamt") > 0)

    inv_struct = F.struct(F.col("ohxact").alias("id"), F.col("lo").alias("lo"), F.col("hi").alias("hi"))
    rc_struct = F.struct(F.col("caxact").alias("id"), F.col("plo").alias("lo"), F.col("phi").alias("hi"))
    none = F.lit(None).cast(rc_struct_type())
    no_id = F.lit(None).cast("bigint").alias("zero_caxact")
    starts = (inv.select("customer_id", F.col("lo").alias("pos"), inv_struct.alias("inv"), none.alias("rc"),
                         F.lit(0).alias("kind"), no_id)
              .unionByName(rcpt.select("customer_id", F.col("plo").alias("pos"), none.alias("inv"),
                                       rc_struct.alias("rc"), F.lit(1).alias("kind"), no_id)))
    if keep_zero:
        starts = starts.unionByName(nothing.select(
            "customer_id", F.col("plo").alias("pos"), none.alias("inv"), none.alias("rc"), F.lit(2).alias("kind"),
            F.col("caxact").cast("bigint").alias("zero_caxact")))
    starts = starts.withColumn("_pblk", F.floor(F.col("pos") / F.lit(POSITION_BLOCK)).cast("bigint"))
    covered = carry_forward(starts, ["customer_id"], "pos", "_pblk", ["inv", "rc"])
    # A pair starts at the later of its two starts; on a tie only the invoice start emits it.
    from_inv = (F.col("kind") == 0) & F.col("rc").isNotNull() & (F.col("pos") < F.col("rc.hi"))
    from_rc = ((F.col("kind") == 1) & F.col("inv").isNotNull() & (F.col("pos") < F.col("inv.hi"))
               & (F.col("pos") > F.col("inv.lo")))
    pairs = covered.filter(from_inv | from_rc).select(
        F.col("rc.id").alias("caxact"), F.col("inv.id").alias("ohxact"), "customer_id",
        (F.least(F.col("inv.hi"), F.col("rc.hi")) - F.col("pos")).cast(MONEY).alias("allocated"),
        (F.col("inv.hi") <= F.col("rc.hi")).alias("closes_invoice"))
    if not keep_zero:
        return pairs
    # Receipt ending exactly at an invoice start: an equi-join on (customer, position).
    ends = rcpt.select("customer_id", F.col("phi").alias("_pos"), "caxact")
    zero = (inv.select("customer_id", F.col("lo").alias("_pos"), "ohxact")
            .join(ends, ["customer_id", "_pos"])
            .select("caxact", "ohxact", "customer_id", F.lit(0).cast(MONEY).alias("allocated"),
                    F.lit(False).alias("closes_invoice")))
    on_invoice = (F.col("kind") == 2) & F.col("inv").isNotNull() & (F.col("pos") < F.col("inv.hi"))
    of_nothing = covered.filter(on_invoice).select(
        F.col("zero_caxact").alias("caxact"), F.col("inv.id").alias("ohxact"), "customer_id",
        F.lit(0).cast(MONEY).alias("allocated"), F.lit(False).alias("closes_invoice"))
    return pairs.unionByName(zero).unionByName(of_nothing)


def rc_struct_type() -> str:
    return f"struct<id:bigint,lo:{POSITION},hi:{POSITION}>"


def apply_invoice_changes(invoices: DataFrame, allocations: DataFrame) -> DataFrame:
    """New open amounts of every touched invoice; both amounts take the new ledger amount."""
    spent = allocations.groupBy("ohxact").agg(F.sum("allocated").alias("_spent"))
    new_gl = (F.col("ohopnamt_gl") - F.col("_spent")).cast(MONEY)
    return (invoices.select("ohxact", "ohopnamt_gl").join(spent, "ohxact")
            .select("ohxact", new_gl.alias("ohopnamt_gl"), new_gl.alias("ohopnamt_doc")))


def balance_rows(invoices: DataFrame, allocations: list[DataFrame], advances: DataFrame) -> DataFrame:
    """Rows (customer_id, ohopnamt_gl) that add up to each customer's open ledger amount after a run.

    What the ``allocations`` paid on ``invoices`` stands in rows of its own, so the ledger need not
    be joined with its changes.
    """
    rows = invoices.select("customer_id", "ohopnamt_gl").union(advances.select("customer_id", "ohopnamt_gl"))
    for paid in allocations:
        rows = rows.union(paid.select("customer_id", -F.col("allocated")))
    return rows


def receipt_remainders(receipts: DataFrame, allocations: DataFrame) -> DataFrame:
    """What each receipt leaves after its allocations (all of it when none)."""
    used = allocations.groupBy("caxact").agg(F.sum("allocated").alias("_used"))
    return (receipts.join(used, "caxact", "left")
            .withColumn("remainder", (F.col("cachkamt") - F.coalesce(F.col("_used"), F.lit(0))).cast(MONEY))
            .drop("_used"))


def book_advances(receipts: DataFrame, allocations: DataFrame, as_of: str,
                  base_ohxact: DataFrame, base_caxact: DataFrame | None = None) -> DataFrame:
    """A positive remainder becomes a ``CO`` row of the negated amount.

    New ids: the highest stored ``ohxact`` plus the receipt's position after the run's
    first receipt id, so they are unique and follow receipt order without a new numbering.
    """
    rest = receipt_remainders(receipts, allocations).filter(F.col("remainder") > 0)
    first = receipts.agg(F.min("caxact").alias("_first_caxact"))
    base = base_ohxact.select(F.coalesce(F.col(base_ohxact.columns[0]), F.lit(0)).cast("bigint").alias("_base_ohxact"))
    # Both bases are single-row aggregates.
    rows = rest.crossJoin(F.broadcast(first)).crossJoin(F.broadcast(base))
    return rows.select(
        (F.col("_base_ohxact") + F.col("caxact") - F.col("_first_caxact") + 1).cast("bigint").alias("ohxact"),
        "caxact", "customer_id", F.lit("CO").alias("ohstatus"), F.lit(1).cast("bigint").alias("ohinvtype"),
        (-F.col("remainder")).cast(MONEY).alias("ohopnamt_gl"), (-F.col("remainder")).cast(MONEY).alias("ohopnamt_doc"),
        F.col("caglcash").alias("ohglar"), F.col("cachknum").alias("ohrefnum"),
        as_day_start(as_of).alias("ohentdate"))


def build_cash_details(allocations: DataFrame, advances: DataFrame | None, receipts: DataFrame,
                       invoices: DataFrame, currency: DataFrame, as_of: str) -> DataFrame:
    """The 26-column detail rows of each receipt: one per allocation and one per advance, if any.

    Without exactly one ledger currency there are none.
    """
    inv = invoices.select("ohxact", "ohglar")
    alloc = (allocations.join(inv, "ohxact")
             .select("caxact", F.col("ohxact").alias("cadoxact"), F.col("ohglar").alias("cadglar"),
                     F.col("allocated").alias("_amt"),
                     F.when(F.col("closes_invoice"), "full").otherwise("partial").alias("kind")))
    if advances is not None:
        alloc = alloc.unionByName(advances.select(
            "caxact", F.col("ohxact").alias("cadoxact"), F.lit(ADVANCE_ACCOUNT).alias("cadglar"),
            (-F.col("ohopnamt_gl")).cast(MONEY).alias("_amt"), F.lit("advance").alias("kind")))
    keyed = alloc.join(receipts.select("caxact", "file_id", "line_num"), "caxact")
    fc = F.broadcast(currency.agg(F.max("fc_id").cast("bigint").alias("_fc"), F.count("*").alias("_currencies"))
                     .filter("_currencies = 1"))
    amt = F.col("_amt").cast(MONEY)
    zero = F.lit(0).cast(MONEY)
    null_money = F.lit(None).cast(MONEY)
    # The currency frame has at most one row.
    return keyed.crossJoin(fc).select(
        "file_id", "line_num", "kind",
        F.col("caxact").alias("cadxact"), "cadoxact", "cadglar", F.col("caxact").alias("cadassocxact"),
        F.lit(None).cast("string").alias("cadglar_exchange"), F.lit(None).cast("bigint").alias("cadjcid_exchange"),
        as_day_start(as_of).alias("cadexpconvdate_exchange"),
        F.lit(None).cast("string").alias("glacode_diff"), F.lit(None).cast("bigint").alias("jobcost_id_diff"),
        F.col("_fc").alias("payment_currency"), F.col("_fc").alias("document_currency"),
        F.col("_fc").alias("gl_currency"),
        amt.alias("cadamt_doc"), zero.alias("caddisamt_doc"), amt.alias("cadamt_gl"), zero.alias("caddisamt_gl"),
        amt.alias("cadcuramt_gl"), null_money.alias("cadamt_exchange_gl"), null_money.alias("taxamt_diff_gl"),
        amt.alias("cadamt_pay"), zero.alias("caddisamt_pay"), amt.alias("cadcuramt_pay"),
        as_day(as_of).alias("cadconvdate_exchange_gl"), as_day(as_of).alias("cadconvdate_exchange_doc"),
        amt.alias("cadcuramt_doc"), F.lit(1).cast("bigint").alias("rec_version"))
