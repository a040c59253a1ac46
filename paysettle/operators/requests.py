"""Card debit requests: who owes at least a threshold, and the file sent to the bank.

The plan is shuffled once by customer (latest method, balance, unbilled usage) and
once more for numbering the lines of the new file.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysettle.functions.money import MONEY, as_day, to_minor
from paysettle.functions.sequences import CUSTOMER_BLOCK, LINE_BLOCK, number_in_blocks
from paysettle.operators.versions import latest_payment_method

CARD_PAYMENT_TYPE = -4
# The only product whose debit includes usage not invoiced yet.
UNBILLED_PRODUCT = 1


def product(products: DataFrame, pm_id: int) -> DataFrame:
    """The card product row of ``pm_id`` (at most one row)."""
    return products.filter(F.col("pm_id") == F.lit(pm_id))


def _products(products: DataFrame, pm_id: int | None) -> DataFrame:
    return products if pm_id is None else product(products, pm_id)


def eligible_card_customers(accounts: DataFrame, methods: DataFrame, products: DataFrame,
                            pm_id: int | None = 1) -> DataFrame:
    """Distinct (pm_id, customer_id, cardnum) whose current method is a card of the product.

    The current method must have type -4 and a card whose first six characters are the
    product's prefix, and the customer must be in the product's price group.  With
    ``pm_id=None`` every product is served in the same pass.  The product table is a
    handful of configuration rows and is broadcast.
    """
    prod = F.broadcast(_products(products, pm_id).select("pm_id", "card_prefix", F.col("prgcode").alias("_pg")))
    cards = (latest_payment_method(methods)
             .filter((F.col("payment_type") == CARD_PAYMENT_TYPE) & F.col("bankaccno").isNotNull())
             .select("customer_id", F.col("bankaccno").alias("cardnum"),
                     F.substring("bankaccno", 1, 6).alias("_prefix")))
    groups = accounts.filter(F.col("prgcode").isNotNull()).select("customer_id", "prgcode")
    return (cards.join(groups, "customer_id")
            .join(prod, (F.col("_prefix") == F.col("card_prefix")) & (F.col("prgcode") == F.col("_pg")))
            .select("pm_id", "customer_id", "cardnum")
            .distinct())


ELIGIBLE_CARD_CUSTOMERS_SQL = """
SELECT DISTINCT m.customer_id, m.bankaccno AS cardnum
FROM payment_methods m
JOIN billing_accounts a ON a.customer_id = m.customer_id
JOIN card_products p ON p.pm_id = 1
WHERE m.seq_id = (SELECT max(seq_id) FROM payment_methods x WHERE x.customer_id = m.customer_id)
  AND m.payment_type = -4
  AND substr(m.bankaccno, 1, 6) = p.card_prefix
  AND a.prgcode = p.prgcode
"""


def open_balance(eligible: DataFrame, invoices: DataFrame) -> DataFrame:
    """Sum of ``ohopnamt_gl`` over all ledger rows of each eligible customer, 0 if none.

    Advances and credits (negative rows) net off.  The ledger is aggregated per customer
    with a map-side partial sum before it meets the eligible pairs.
    """
    sums = invoices.groupBy("customer_id").agg(F.sum("ohopnamt_gl").alias("_sum"))
    return (eligible.join(sums, "customer_id", "left")
            .withColumn("balance", F.coalesce(F.col("_sum"), F.lit(0)).cast(MONEY))
            .drop("_sum"))


OPEN_BALANCE_SQL = f"""
WITH eligible AS ({ELIGIBLE_CARD_CUSTOMERS_SQL})
SELECT e.customer_id, e.cardnum,
       CAST(coalesce((SELECT sum(ohopnamt_gl) FROM invoices i WHERE i.customer_id = e.customer_id), 0)
            AS DECIMAL(18,2)) AS balance
FROM eligible e
"""


def add_unbilled(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add usage not invoiced yet, only for the product that debits it; NULL counts as 0.

    ``balances`` carries ``pm_id``; rows of other products keep their balance.
    """
    unbilled = accounts.select("customer_id", "unbilled_amount")
    extra = F.when(F.col("pm_id") == UNBILLED_PRODUCT, F.coalesce(F.col("unbilled_amount"), F.lit(0))) \
        .otherwise(F.lit(0))
    return (balances.join(unbilled, "customer_id", "left")
            .withColumn("amount", (F.col("balance") + extra).cast(MONEY))
            .drop("unbilled_amount", "balance"))


ADD_UNBILLED_SQL = f"""
WITH balances AS ({OPEN_BALANCE_SQL})
SELECT b.customer_id, b.cardnum,
       CAST(b.balance + coalesce(a.unbilled_amount, 0) AS DECIMAL(18,2)) AS amount
FROM balances b LEFT JOIN billing_accounts a ON a.customer_id = b.customer_id
"""


def select_debits(amounts: DataFrame, threshold: Decimal | str | float = Decimal("100.00")) -> DataFrame:
    """Rows owing at least ``threshold``, in minor units; a negative threshold gives no rows."""
    limit = Decimal(str(threshold))
    kept = amounts.filter(F.col("amount") >= F.lit(limit))
    if limit < 0:
        kept = kept.filter(F.lit(False))
    return kept.withColumn("amount_minor", to_minor(F.col("amount"))).drop("amount")


SELECT_DEBITS_SQL = f"""
WITH amounts AS ({ADD_UNBILLED_SQL})
SELECT customer_id, cardnum, CAST(round(amount * 100) AS BIGINT) AS amount_minor
FROM amounts WHERE amount >= 100.00
"""


def request_names(card_type, day, seq_id):
    """Request file name: ``B``, card type, year digit, day of year, sequence, ``.UMC``."""
    return F.concat(F.lit("B"), card_type, (F.year(day) % 10).cast("string"),
                    F.lpad(F.dayofyear(day).cast("string"), 3, "0"),
                    F.lpad(seq_id.cast("string"), 2, "0"), F.lit(".UMC"))


def reply_name(fbname):
    """The reply name: the request name with only its first letter replaced by ``I``."""
    return F.concat(F.lit("I"), F.substring(fbname, F.lit(2), F.length(fbname)))


MAX_DAILY_SEQUENCE = 99


def register_request_files(requests: DataFrame, products: DataFrame,
                           as_of: str = "2027-01-04 09:00:00") -> DataFrame:
    """The next request header of the day for each product row given, in pm_id order.

    ``file_id`` continues after the highest registered id, one per product in ascending
    ``pm_id``; ``seq_id`` counts the product's files of the day.  A sequence over 99 or a
    name already registered is refused and takes no id.  The requests table is reduced
    to one row per product before it meets the (few) product rows.
    """
    day = as_day(as_of)
    max_id = requests.agg(F.coalesce(F.max("file_id"), F.lit(0)).alias("_max_id"))
    today = (requests.filter(F.col("entdate") == day).groupBy("pm_id")
             .agg(F.count(F.lit(1)).alias("_today")))
    head = (products.select("pm_id", "card_type").join(today, "pm_id", "left")
            .select(F.col("pm_id").cast("bigint").alias("pm_id"), "card_type",
                    day.alias("entdate"),
                    (F.coalesce(F.col("_today"), F.lit(0)) + 1).cast("bigint").alias("seq_id")))
    head = (head.withColumn("fbname", request_names(F.col("card_type"), F.col("entdate"), F.col("seq_id")))
            .withColumn("finame", reply_name(F.col("fbname"))))
    used = requests.select(F.col("fbname").alias("_used")).distinct()
    head = (head.join(used, head["fbname"] == used["_used"], "left_anti")
            .filter(F.col("seq_id") <= MAX_DAILY_SEQUENCE))
    # Product rows are configuration (a handful), so one ordered window over them is fine;
    # the highest stored id is a single-row aggregate.
    rank = F.row_number().over(Window.orderBy("pm_id"))
    return (head.crossJoin(F.broadcast(max_id))
            .select((F.col("_max_id") + rank).cast("bigint").alias("file_id"), "pm_id", "entdate", "seq_id",
                    "fbname", "finame",
                    F.lit(0).cast("bigint").alias("fbcount"), F.lit(0).cast("bigint").alias("fbamount"),
                    F.lit(0).cast("bigint").alias("ficount"), F.lit(0).cast("bigint").alias("fiamount"),
                    F.lit(None).cast("string").alias("processed")))


def register_request_file(requests: DataFrame, products: DataFrame, pm_id: int = 1,
                          as_of: str = "2027-01-04 09:00:00") -> DataFrame:
    """The next request header of the day for one product, or no row when refused."""
    return register_request_files(requests, product(products, pm_id), as_of)


def number_request_lines(debits: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines 1..n of each new file in (customer_id, cardnum) order, with zero outcomes.

    ``debits`` and ``headers`` carry ``pm_id``.  One global numbering over
    (pm_id, customer_id, cardnum), in blocks of customer ids, is shifted so that each
    product's file starts at 1.
    """
    blocks = [F.col("pm_id"), F.floor(F.col("customer_id") / CUSTOMER_BLOCK)]
    numbered = number_in_blocks(debits, blocks, ["customer_id", "cardnum"], "_n", start=0)
    firsts = numbered.groupBy("pm_id").agg(F.min("_n").alias("_first"))
    # One row per product with debits: a handful of rows.
    head = F.broadcast(headers.select("pm_id", "file_id", F.col("entdate").alias("_entdate"))
                       .join(firsts, "pm_id"))
    return numbered.join(head, "pm_id").select(
        "pm_id", "file_id", (F.col("_n") - F.col("_first") + 1).cast("bigint").alias("line_num"),
        "customer_id", "cardnum",
        F.col("amount_minor").cast("bigint").alias("amount"),
        F.col("_entdate").alias("entdate"),
        F.lit(0).cast("bigint").alias("amount_paid"),
        F.lit("0").alias("err_id"),
        F.lit(None).cast("string").alias("status"))


def request_control_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Line count and minor-unit total per request header; 0 and 0 without lines."""
    totals = (lines.dropDuplicates(["file_id", "line_num"]).groupBy("file_id")
              .agg(F.count(F.lit(1)).alias("_count"), F.sum("amount").alias("_amount")))
    return (headers.join(totals, "file_id", "left")
            .withColumn("fbcount", F.coalesce(F.col("_count"), F.lit(0)).cast("bigint"))
            .withColumn("fbamount", F.coalesce(F.col("_amount"), F.lit(0)).cast("bigint"))
            .drop("_count", "_amount"))


REQUEST_CONTROL_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT file_id, line_num, amount FROM card_request_lines)
SELECT r.file_id, r.fbname,
       CAST((SELECT count(*) FROM lines l WHERE l.file_id = r.file_id) AS BIGINT) AS fbcount,
       CAST(coalesce((SELECT sum(amount) FROM lines l WHERE l.file_id = r.file_id), 0) AS BIGINT) AS fbamount
FROM card_requests r
"""


def render_request_file(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The text of each request file: one row per output line (fbname, line_no, text).

    Line 1 is ``name:count;``, then ``line:card:amount:DDMMYYYY;`` in line order, then
    ``name:total:control_group;``; names are lower case.  A header without lines has no
    file.  Output line numbers are a dense numbering in blocks of line numbers, so a
    file of millions of lines is numbered by many tasks.
    """
    body = lines.dropDuplicates(["file_id", "line_num"]).join(
        headers.select("file_id", "fbname"), "file_id")
    totals = body.groupBy("file_id", "fbname").agg(
        F.count(F.lit(1)).alias("_count"), F.sum("amount").alias("_total"))
    name = F.lower(F.col("fbname"))
    head = totals.select("fbname", F.lit(1).cast("bigint").alias("line_no"),
                         F.concat(name, F.lit(":"), F.col("_count").cast("string"), F.lit(";")).alias("text"))
    foot = totals.select("fbname", (F.col("_count") + 2).cast("bigint").alias("line_no"),
                         F.concat(name, F.lit(":"), F.col("_total").cast("string"),
                                  F.lit(":control_group;")).alias("text"))
    blocks = [F.col("file_id"), F.floor(F.col("line_num") / LINE_BLOCK)]
    numbered = number_in_blocks(body, blocks, ["line_num"], "_rank", start=1)
    firsts = numbered.groupBy("file_id").agg(F.min("_rank").alias("_first"))
    numbered = numbered.join(firsts, "file_id")
    detail = numbered.select("fbname", (F.col("_rank") - F.col("_first") + 2).cast("bigint").alias("line_no"),
                         F.concat(F.col("line_num").cast("string"), F.lit(":"), F.col("cardnum"), F.lit(":"),
                                  F.col("amount").cast("string"), F.lit(":"),
                                  F.date_format("entdate", "ddMMyyyy"), F.lit(";")).alias("text"))
    return head.unionByName(detail).unionByName(foot)


REGISTER_REQUEST_FILE_SQL = """
WITH head AS (
  SELECT (SELECT coalesce(max(file_id), 0) + 1 FROM card_requests) AS file_id, p.pm_id,
         DATE '2027-01-04' AS entdate,
         (SELECT count(*) FROM card_requests r WHERE r.pm_id = p.pm_id AND r.entdate = DATE '2027-01-04') + 1
           AS seq_id, p.card_type
  FROM card_products p WHERE p.pm_id = 1),
named AS (
  SELECT *, 'B' || card_type || CAST(year(entdate) % 10 AS VARCHAR)
            || lpad(CAST(dayofyear(entdate) AS VARCHAR), 3, '0') || lpad(CAST(seq_id AS VARCHAR), 2, '0')
            || '.UMC' AS fbname
  FROM head)
SELECT file_id, pm_id, entdate, seq_id, fbname, 'I' || substr(fbname, 2) AS finame,
       0 AS fbcount, 0 AS fbamount, 0 AS ficount, 0 AS fiamount, CAST(NULL AS VARCHAR) AS processed
FROM named
WHERE seq_id <= 99 AND fbname NOT IN (SELECT fbname FROM card_requests)
"""

NUMBER_REQUEST_LINES_SQL = f"""
WITH debits AS ({SELECT_DEBITS_SQL}), head AS ({REGISTER_REQUEST_FILE_SQL})
SELECT h.file_id, row_number() OVER (ORDER BY d.customer_id, d.cardnum) AS line_num, d.customer_id, d.cardnum,
       d.amount_minor AS amount, h.entdate, 0 AS amount_paid, '0' AS err_id, CAST(NULL AS VARCHAR) AS status
FROM debits d CROSS JOIN head h
"""
