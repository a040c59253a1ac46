"""Master-data audits of card customers, the line report of request files and the aging of receivables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysettle.functions.money import MONEY, as_day, to_major
from paysettle.functions.text import join_names
from paysettle.operators.versions import latest_contract_contact, latest_payment_method

AUDIT_COLUMNS = ["custcode", "customer_name", "prgname", "bankaccno"]


def _audit_name(contact: DataFrame):
    # Last and first name with no space between them, cut to 60 characters.
    return join_names(contact["cclname"], contact["ccfname"], "", 60)


def audit_group_wrong_card(accounts: DataFrame, methods: DataFrame, contacts: DataFrame,
                           products: DataFrame, price_groups: DataFrame) -> DataFrame:
    """Members of each product's price group whose current card lacks the group's prefix.

    One row per customer, product row of its group, current method (ties repeat) and
    contract contact; ``prgcode`` tags the group.  Pass products filtered to one group
    for a single report.  NULL cards never qualify.
    """
    prods = F.broadcast(products.select("prgcode", "card_prefix"))
    members = accounts.filter(F.col("prgcode").isNotNull()).select("customer_id", "custcode", "prgcode")
    current = latest_payment_method(methods).filter(F.col("bankaccno").isNotNull()) \
        .select("customer_id", "bankaccno")
    contact = latest_contract_contact(contacts)
    groups = F.broadcast(price_groups.select("prgcode", "prgname"))
    rows = (members.join(prods, "prgcode").join(current, "customer_id")
            .filter(F.substring("bankaccno", 1, 6) != F.col("card_prefix"))
            .join(contact, "customer_id").join(groups, "prgcode"))
    return rows.select("prgcode", "custcode", _audit_name(contact).alias("customer_name"), "prgname", "bankaccno")


def audit_card_wrong_group(accounts: DataFrame, methods: DataFrame, contacts: DataFrame,
                           products: DataFrame, price_groups: DataFrame) -> DataFrame:
    """Customers outside each product's price group whose current card has its prefix.

    ``prgcode`` tags the product's group; ``prgname`` is the customer's own group.  The
    join on the six-character prefix is an equi-join against the broadcast products.
    """
    prods = F.broadcast(products.select(F.col("prgcode").alias("_audit_group"), "card_prefix"))
    current = (latest_payment_method(methods).filter(F.col("bankaccno").isNotNull())
               .select("customer_id", "bankaccno", F.substring("bankaccno", 1, 6).alias("card_prefix")))
    outsiders = accounts.filter(F.col("prgcode").isNotNull()).select("customer_id", "custcode", "prgcode")
    contact = latest_contract_contact(contacts)
    groups = F.broadcast(price_groups.select("prgcode", "prgname"))
    rows = (current.join(prods, "card_prefix").join(outsiders, "customer_id")
            .filter(F.col("prgcode") != F.col("_audit_group"))
            .join(contact, "customer_id").join(groups, "prgcode"))
    return rows.select(F.col("_audit_group").alias("prgcode"), "custcode",
                       _audit_name(contact).alias("customer_name"), "prgname", "bankaccno")


def audit_cards(accounts: DataFrame, methods: DataFrame, contacts: DataFrame, products: DataFrame,
                price_groups: DataFrame, mode: str | None, prgcode: str) -> DataFrame:
    """Mode ``G``: group members with a foreign card; any other mode: outsiders with its card."""
    chosen = products.filter(F.col("prgcode") == F.lit(prgcode))
    report = audit_group_wrong_card if mode == "G" else audit_card_wrong_group
    return report(accounts, methods, contacts, chosen, price_groups).select(*AUDIT_COLUMNS)


def audit_all_price_groups(accounts: DataFrame, methods: DataFrame, contacts: DataFrame,
                           products: DataFrame, price_groups: DataFrame) -> DataFrame:
    """Both audits for every price group a product serves, tagged with group and mode."""
    g = audit_group_wrong_card(accounts, methods, contacts, products, price_groups) \
        .withColumn("mode", F.lit("G"))
    o = audit_card_wrong_group(accounts, methods, contacts, products, price_groups) \
        .withColumn("mode", F.lit("O"))
    return g.unionByName(o).select("prgcode", "mode", *AUDIT_COLUMNS)


_LATEST_METHOD = """(SELECT * FROM payment_methods m WHERE seq_id =
    (SELECT max(seq_id) FROM payment_methods x WHERE x.customer_id = m.customer_id))"""
_LATEST_CONTACT = """(SELECT DISTINCT customer_id, ccseq, cclname, ccfname FROM contacts c
    WHERE cccontract = 'X' AND ccseq = (SELECT max(ccseq) FROM contacts x
    WHERE x.customer_id = c.customer_id AND x.cccontract = 'X'))"""

AUDIT_GROUP_WRONG_CARD_SQL = f"""
SELECT a.custcode, substr(coalesce(c.cclname, '') || coalesce(c.ccfname, ''), 1, 60) AS customer_name,
       g.prgname, m.bankaccno
FROM billing_accounts a
JOIN card_products p ON p.prgcode = a.prgcode
JOIN (SELECT DISTINCT customer_id, seq_id, payment_type, bankaccno FROM {_LATEST_METHOD}) m
  ON m.customer_id = a.customer_id
JOIN {_LATEST_CONTACT} c ON c.customer_id = a.customer_id
JOIN price_groups g ON g.prgcode = a.prgcode
WHERE a.prgcode = '1' AND substr(m.bankaccno, 1, 6) <> p.card_prefix
"""

AUDIT_CARD_WRONG_GROUP_SQL = f"""
SELECT a.custcode, substr(coalesce(c.cclname, '') || coalesce(c.ccfname, ''), 1, 60) AS customer_name,
       g.prgname, m.bankaccno
FROM card_products p
JOIN (SELECT DISTINCT customer_id, seq_id, payment_type, bankaccno FROM {_LATEST_METHOD}) m
  ON substr(m.bankaccno, 1, 6) = p.card_prefix
JOIN billing_accounts a ON a.customer_id = m.customer_id AND a.prgcode <> p.prgcode
JOIN {_LATEST_CONTACT} c ON c.customer_id = a.customer_id
JOIN price_groups g ON g.prgcode = a.prgcode
WHERE p.prgcode = '1'
"""


def request_line_report(requests: DataFrame, lines: DataFrame, accounts: DataFrame,
                        contacts: DataFrame, errors: DataFrame) -> DataFrame:
    """Per request line: customer code and name, card, amounts in major units, error text.

    Lines whose customer is unknown or has no contract contact are dropped.  The name
    is last name, a space and first name, NULL parts empty, cut to 40 characters.
    """
    contact = latest_contract_contact(contacts)
    base = (lines.dropDuplicates(["file_id", "line_num"])
            .join(requests.select("file_id"), "file_id", "left_semi")
            .join(accounts.select("customer_id", "custcode"), "customer_id")
            .join(contact, "customer_id")
            .join(F.broadcast(errors.select("err_id", "err_desc")), "err_id", "left"))
    return base.select(
        "file_id", "line_num", "custcode",
        join_names(F.col("cclname"), F.col("ccfname"), " ", 40).alias("customer_name"),
        "cardnum", to_major(F.col("amount")).alias("amount"), to_major(F.col("amount_paid")).alias("amount_paid"),
        "err_id", "err_desc", "status")


REQUEST_REPORT_ALL_FILES_SQL = f"""
SELECT l.file_id, l.line_num, a.custcode,
       substr(coalesce(c.cclname, '') || ' ' || coalesce(c.ccfname, ''), 1, 40) AS customer_name,
       l.cardnum, CAST(l.amount / 100.0 AS DECIMAL(18,2)) AS amount,
       CAST(l.amount_paid / 100.0 AS DECIMAL(18,2)) AS amount_paid,
       l.err_id, e.err_desc, l.status
FROM (SELECT DISTINCT * FROM card_request_lines) l
JOIN card_requests r ON r.file_id = l.file_id
JOIN billing_accounts a ON a.customer_id = l.customer_id
JOIN {_LATEST_CONTACT} c ON c.customer_id = l.customer_id
LEFT JOIN bank_errors e ON e.err_id = l.err_id
"""


REQUEST_FILE_REPORT_SQL = f"""
SELECT line_num, custcode, customer_name, cardnum, amount, amount_paid, err_id, err_desc, status
FROM ({REQUEST_REPORT_ALL_FILES_SQL}) WHERE file_id = 1
"""

AUDIT_ALL_PRICE_GROUPS_SQL = f"""
SELECT p.prgcode, 'G' AS mode, a.custcode,
       substr(coalesce(c.cclname, '') || coalesce(c.ccfname, ''), 1, 60) AS customer_name, g.prgname, m.bankaccno
FROM billing_accounts a
JOIN card_products p ON p.prgcode = a.prgcode
JOIN (SELECT DISTINCT customer_id, seq_id, payment_type, bankaccno FROM {_LATEST_METHOD}) m
  ON m.customer_id = a.customer_id
JOIN {_LATEST_CONTACT} c ON c.customer_id = a.customer_id
JOIN price_groups g ON g.prgcode = a.prgcode
WHERE substr(m.bankaccno, 1, 6) <> p.card_prefix
UNION ALL
SELECT p.prgcode, 'O', a.custcode,
       substr(coalesce(c.cclname, '') || coalesce(c.ccfname, ''), 1, 60), g.prgname, m.bankaccno
FROM card_products p
JOIN (SELECT DISTINCT customer_id, seq_id, payment_type, bankaccno FROM {_LATEST_METHOD}) m
  ON substr(m.bankaccno, 1, 6) = p.card_prefix
JOIN billing_accounts a ON a.customer_id = m.customer_id AND a.prgcode <> p.prgcode
JOIN {_LATEST_CONTACT} c ON c.customer_id = a.customer_id
JOIN price_groups g ON g.prgcode = a.prgcode
"""


def receivables_aging(invoices: DataFrame, accounts: DataFrame, as_of: str) -> DataFrame:
    """What each customer with open invoices owes by their age in days, and the credits against it.

    Invoices entered after ``as_of`` have age 0.  ``net`` is the sum of all ages and the
    credits, which are zero or negative.  One partial aggregate serves all columns.
    """
    amount, age = F.col("ohopnamt_gl"), F.greatest(F.datediff(as_day(as_of), "ohentdate"), F.lit(0))
    is_open = (F.col("ohstatus") == "IN") & (amount > 0)

    def total(rows):
        return F.coalesce(F.sum(F.when(rows, amount)), F.lit(0)).cast(MONEY)

    sums = invoices.groupBy("customer_id").agg(
        total(is_open & (age <= 30)).alias("days_0_30"), total(is_open & age.between(31, 60)).alias("days_31_60"),
        total(is_open & age.between(61, 90)).alias("days_61_90"), total(is_open & (age > 90)).alias("days_over_90"),
        total(amount < 0).alias("credits"), F.bool_or(is_open).alias("_owes")).filter("_owes")
    net = sum((F.col(c) for c in ("days_31_60", "days_61_90", "days_over_90", "credits")), F.col("days_0_30"))
    return (sums.join(accounts.select("customer_id", "custcode"), "customer_id", "left")
            .select("customer_id", "custcode", "days_0_30", "days_31_60", "days_61_90", "days_over_90", "credits",
                    net.cast(MONEY).alias("net")))


RECEIVABLES_AGING_SQL = """
WITH aged AS (
  SELECT customer_id, ohopnamt_gl AS amount, ohstatus = 'IN' AND ohopnamt_gl > 0 AS is_open,
         greatest(DATE '2027-01-04' - CAST(ohentdate AS DATE), 0) AS age
  FROM invoices),
sums AS (
  SELECT customer_id,
         coalesce(sum(amount) FILTER (is_open AND age <= 30), 0) AS days_0_30,
         coalesce(sum(amount) FILTER (is_open AND age BETWEEN 31 AND 60), 0) AS days_31_60,
         coalesce(sum(amount) FILTER (is_open AND age BETWEEN 61 AND 90), 0) AS days_61_90,
         coalesce(sum(amount) FILTER (is_open AND age > 90), 0) AS days_over_90,
         coalesce(sum(amount) FILTER (amount < 0), 0) AS credits
  FROM aged GROUP BY customer_id HAVING bool_or(is_open))
SELECT s.customer_id, a.custcode, days_0_30, days_31_60, days_61_90, days_over_90, credits,
       days_0_30 + days_31_60 + days_61_90 + days_over_90 + credits AS net
FROM sums s LEFT JOIN billing_accounts a ON a.customer_id = s.customer_id
"""
