"""Whether customers made up later for card debits that the bank declined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysettle.functions.money import MONEY, to_major

# Adds up the days after the decline until they reach the declined amount.
_MADE_UP = f"""
aggregate(filter(money, m -> m.day > declined_on),
          named_struct('day', cast(null as date), 'card', cast(0 as {MONEY}), 'cash', cast(0 as {MONEY})),
          (sum, m) -> if(sum.day is not null, sum, named_struct(
              'day', if(sum.card + sum.cash + m.card + m.cash >= amount, m.day, null),
              'card', cast(sum.card + m.card as {MONEY}), 'cash', cast(sum.cash + m.cash as {MONEY}))))
"""


def money_by_day(lines: DataFrame, receipts: DataFrame, payment_files: DataFrame) -> DataFrame:
    """What each customer paid per day, by card debit and by statement payment.

    Card money counts on its request's day, statement money on the day its file came in.
    """
    none = F.lit(0).cast(MONEY)
    card = lines.filter("status = 'X' and amount_paid > 0").select(
        "customer_id", F.to_date("entdate").alias("day"), to_major(F.col("amount_paid")).alias("card"), none.alias("cash"))
    cash = receipts.join(payment_files.select("file_id", "modification_time"), "file_id").select(
        "customer_id", F.to_date("modification_time").alias("day"), none.alias("card"), F.col("cachkamt").alias("cash"))
    return card.union(cash).groupBy("customer_id", "day").agg(
        F.sum("card").cast(MONEY).alias("card"), F.sum("cash").cast(MONEY).alias("cash"))


def declined_debit_recovery(lines: DataFrame, errors: DataFrame, receipts: DataFrame, payment_files: DataFrame) -> DataFrame:
    """Each declined request line with the day by which later money reached its amount.

    Every line is judged by itself, since each request asks for the whole open balance.  A
    customer's money is one row with at most one entry per calendar day, so a customer with
    very many declined lines or payments stays cheap to join.
    """
    lines = lines.dropDuplicates(["file_id", "line_num"])
    money = (money_by_day(lines, receipts, payment_files).groupBy("customer_id")
             .agg(F.array_sort(F.collect_list(F.struct("day", "card", "cash"))).alias("money")))
    declined = lines.filter("status = 'X' and amount > 0 and amount_paid = 0").select(
        "file_id", "line_num", "customer_id", F.to_date("entdate").alias("declined_on"),
        to_major(F.col("amount")).alias("amount"), "err_id")
    return (declined.join(money, "customer_id", "left").withColumn("made_up", F.expr(_MADE_UP))
            .join(errors.select("err_id", "err_desc").dropDuplicates(["err_id"]), "err_id", "left")
            .select("file_id", "line_num", "customer_id", "declined_on", "amount", "err_id", "err_desc",
                    F.col("made_up.day").alias("recovered_on"),
                    *[F.coalesce(f"made_up.{kind}", F.lit(0)).cast(MONEY).alias(f"by_{kind}") for kind in ("card", "cash")]))
