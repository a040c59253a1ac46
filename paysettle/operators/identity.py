"""Payer identification: account code first, then phone number.

Each lookup table is first reduced to one row per key (lowest customer id and the
number of distinct candidates), so a payment meets at most one row.  A hot key (one
corporate code paying a tenth of all payments) is a skewed equi-join that adaptive
execution splits; the reduced side is one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHONE_PREFIX = "50"


def join_key(key: Column, apart: Column | None = None) -> Column:
    """A key to join with, spread by ``apart`` where it is null.

    Rows without a key match nothing, but by the key alone all of them would go to one task.
    """
    spread = F.lit(0) if apart is None else F.when(key.isNull(), apart).otherwise(0)
    return F.struct(key.alias("key"), spread.cast("bigint").alias("apart"))


def code_candidates(accounts: DataFrame) -> DataFrame:
    """Per customer code: the lowest customer id and the number of distinct customers."""
    return (accounts.filter(F.col("custcode").isNotNull())
            .groupBy("custcode")
            .agg(F.min("customer_id").alias("by_code"), F.count_distinct("customer_id").alias("candidates")))


def phone_candidates(services: DataFrame) -> DataFrame:
    """Per active number (no deactivation date): lowest customer id and distinct customers."""
    return (services.filter(F.col("cs_deactiv_date").isNull())
            .groupBy("dn_num")
            .agg(F.min("customer_id").alias("by_phone"), F.count_distinct("customer_id").alias("candidates")))


def match_by_custcode(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """The customer whose code equals the payment's exactly; the lowest id wins a tie."""
    return (payments.filter(F.col("custcode").isNotNull())
            .join(code_candidates(accounts), "custcode", "left")
            .select("file_id", "line_num", "by_code",
                    F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates")))


def match_by_phone(payments: DataFrame, services: DataFrame, prefix: str = PHONE_PREFIX) -> DataFrame:
    """The owner of the active service whose number is the prefix plus the payment's phone."""
    lookup = phone_candidates(services)
    return (payments.filter(F.col("phone_number").isNotNull())
            .withColumn("dn_num", F.concat(F.lit(prefix), F.col("phone_number")))
            .join(lookup, "dn_num", "left")
            .select("file_id", "line_num", "by_phone",
                    F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates")))


def resolve_payers(payments: DataFrame, accounts: DataFrame, services: DataFrame,
                   prefix: str = PHONE_PREFIX) -> DataFrame:
    """Fill ``customer_id`` of pending payments (no customer, not processed).

    The code match wins, then the phone match, else NULL.  ``matched_by`` tells which;
    ``ambiguous`` is true when the chosen key had several candidate customers.  Other
    rows keep their customer.  Both lookups are joined in one pass over the payments.
    """
    codes = code_candidates(accounts).select(
        join_key(F.col("custcode")).alias("_code"), "by_code", F.col("candidates").alias("_code_n"))
    phones = phone_candidates(services).select(
        join_key(F.col("dn_num")).alias("_dn"), "by_phone", F.col("candidates").alias("_phone_n"))
    pending = F.col("customer_id").isNull() & F.col("processed").isNull()
    line = F.xxhash64("file_id", "line_num")
    j = (payments.withColumn("_code", join_key(F.col("custcode"), line))
         .withColumn("_dn", join_key(F.concat(F.lit(prefix), F.col("phone_number")), line))
         .join(codes, "_code", "left").join(phones, "_dn", "left"))
    matched_by = F.when(pending & F.col("by_code").isNotNull(), F.lit("code")) \
        .when(pending & F.col("by_phone").isNotNull(), F.lit("phone"))
    chosen = F.when(matched_by == "code", F.col("by_code")).when(matched_by == "phone", F.col("by_phone"))
    ambiguous = F.coalesce(F.when(matched_by == "code", F.col("_code_n") > 1)
                           .when(matched_by == "phone", F.col("_phone_n") > 1), F.lit(False))
    return (j.withColumn("matched_by", matched_by)
            .withColumn("ambiguous", ambiguous)
            .withColumn("customer_id", F.when(pending, chosen).otherwise(F.col("customer_id")).cast("bigint"))
            .drop("_dn", "_code", "by_code", "by_phone", "_code_n", "_phone_n"))


def misdirected_phone_payments(resolved: DataFrame, files: DataFrame, services: DataFrame,
                               prefix: str = PHONE_PREFIX) -> DataFrame:
    """Payments credited by phone number to someone who did not own it when they came in.

    Numbers are recycled, and identification knows only today's owner.  ``resolved`` holds
    payments after ``resolve_payers``; ``files`` gives the day on which each statement came.
    A number's owners on that day are the customers of its services active then.  A payment
    credited to nobody is returned if there was an owner.

    A number's periods are first gathered in one row, whose size is bounded by how often a
    number changes hands, so a number that many pay to never multiplies its payments.
    """
    periods = (services.filter("dn_num is not null and customer_id is not null and cs_activ_date is not null")
               .groupBy("dn_num").agg(F.collect_set(F.struct(
                   "customer_id", F.to_date("cs_activ_date").alias("since"),
                   F.to_date("cs_deactiv_date").alias("until"))).alias("periods")))
    arrived = files.select("file_id", F.to_date("modification_time").alias("pay_day"))
    owned = F.filter("periods", lambda p: (p["since"] <= F.col("pay_day"))
                     & (p["until"].isNull() | (p["until"] > F.col("pay_day"))))
    owners = F.coalesce(F.array_distinct(F.transform(owned, lambda p: p["customer_id"])), F.array().cast("array<bigint>"))
    by_phone = F.col("phone_number").isNotNull() & ~F.col("matched_by").eqNullSafe("code")
    return (resolved.filter(by_phone).withColumn("dn_num", F.concat(F.lit(prefix), F.col("phone_number")))
            .join(arrived, "file_id").join(periods, "dn_num", "left").withColumn("found", owners)
            .filter(F.when(F.col("customer_id").isNull(), F.size("found") > 0)
                    .otherwise(~F.array_contains("found", F.col("customer_id"))))
            .select("file_id", "line_num", "phone_number", "amount", "pay_day", F.col("customer_id").alias("credited_to"),
                    F.array_min("found").alias("owner_id"), F.size("found").cast("bigint").alias("owners")))


def ambiguous_payer_keys(accounts: DataFrame, services: DataFrame) -> DataFrame:
    """Account codes and active numbers that point to two or more customers.

    Keys are first reduced to distinct (key, customer) pairs and counted, and only keys
    with two or more customers collect their ids.
    """
    codes = accounts.filter(F.col("custcode").isNotNull()).select(
        F.lit("code").alias("kind"), F.col("custcode").alias("key_value"), "customer_id")
    phones = services.filter(F.col("cs_deactiv_date").isNull()).select(
        F.lit("phone").alias("kind"), F.col("dn_num").alias("key_value"), "customer_id")
    pairs = codes.unionByName(phones).distinct()
    counts = pairs.groupBy("kind", "key_value").agg(F.count(F.lit(1)).alias("customers")) \
        .filter(F.col("customers") >= 2)
    return (pairs.join(counts, ["kind", "key_value"])
            .groupBy("kind", "key_value", "customers")
            .agg(F.array_sort(F.collect_list("customer_id")).alias("customer_ids")))


AMBIGUOUS_PAYER_KEYS_SQL = """
WITH pairs AS (
  SELECT DISTINCT 'code' AS kind, custcode AS key_value, customer_id FROM billing_accounts
  WHERE custcode IS NOT NULL
  UNION
  SELECT DISTINCT 'phone', dn_num, customer_id FROM contract_services WHERE cs_deactiv_date IS NULL)
SELECT kind, key_value, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM pairs GROUP BY kind, key_value HAVING count(*) >= 2
"""

MISDIRECTED_PHONE_PAYMENTS_SQL = """
WITH paid AS (
  SELECT r.*, CAST(f.modification_time AS DATE) AS pay_day
  FROM resolved_payments r JOIN payment_files f USING (file_id)
  WHERE r.phone_number IS NOT NULL AND r.matched_by IS DISTINCT FROM 'code'),
owned AS (
  SELECT p.file_id, p.line_num, min(s.customer_id) AS owner_id, count(DISTINCT s.customer_id) AS owners,
         coalesce(bool_or(s.customer_id = p.customer_id), false) AS right_payer
  FROM paid p LEFT JOIN contract_services s
    ON s.dn_num = '50' || p.phone_number AND CAST(s.cs_activ_date AS DATE) <= p.pay_day
   AND (s.cs_deactiv_date IS NULL OR CAST(s.cs_deactiv_date AS DATE) > p.pay_day)
  GROUP BY p.file_id, p.line_num)
SELECT file_id, line_num, phone_number, amount, pay_day, customer_id AS credited_to, owner_id, owners
FROM paid JOIN owned USING (file_id, line_num)
WHERE NOT right_payer AND (customer_id IS NOT NULL OR owners > 0)
"""
