"""Decline propensity of open card request lines, learned from settled lines.

A logistic regression (Spark ML, trained on the executors) over features that are
known before the bank answers: the requested amount, the customer's balance and open
invoices, the age of the current payment method and the customer's earlier outcomes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from paysettle.operators.versions import latest_payment_method

FEATURES = ["log_amount", "balance", "open_total", "open_count", "method_age_days",
            "earlier_requests", "earlier_declines", "earlier_decline_rate"]


def line_features(lines: DataFrame, requests: DataFrame, accounts: DataFrame, invoices: DataFrame,
                  methods: DataFrame) -> DataFrame:
    """One row per request line with its features and, when settled, its label.

    Earlier outcomes count only lines of lower file ids of the same customer, so a
    settled line never sees its own outcome.  A customer has one line per request file
    and card, so the per-customer window is small.
    """
    lines = lines.dropDuplicates(["file_id", "line_num"]).join(requests.select("file_id"), "file_id", "left_semi")
    settled = F.col("status") == "X"
    declined = settled & (F.col("amount_paid") == 0) & (F.col("amount") > 0)
    w = (Window.partitionBy("customer_id").orderBy("file_id", "line_num")
         .rowsBetween(Window.unboundedPreceding, -1))
    hist = (lines.withColumn("_settled", F.when(settled, 1).otherwise(0))
            .withColumn("_declined", F.when(declined, 1).otherwise(0))
            .withColumn("earlier_requests", F.coalesce(F.sum("_settled").over(w), F.lit(0)).cast("double"))
            .withColumn("earlier_declines", F.coalesce(F.sum("_declined").over(w), F.lit(0)).cast("double")))
    opened = (invoices.filter((F.col("ohstatus") == "IN") & (F.col("ohopnamt_gl") > 0))
              .groupBy("customer_id")
              .agg(F.sum("ohopnamt_gl").cast(DoubleType()).alias("open_total"),
                   F.count(F.lit(1)).cast(DoubleType()).alias("open_count")))
    method = (latest_payment_method(methods).join(methods.select("customer_id", "seq_id", "entdate"),
                                                  ["customer_id", "seq_id"])
              .groupBy("customer_id").agg(F.max("entdate").alias("_method_date")))
    acct = accounts.select("customer_id", F.col("cscurbalance").cast(DoubleType()).alias("balance"))
    f = (hist.join(acct, "customer_id", "left").join(opened, "customer_id", "left")
         .join(method, "customer_id", "left"))
    return f.select(
        "file_id", "line_num", "customer_id", "amount", "status",
        F.when(settled, F.when(declined, 1.0).otherwise(0.0)).alias("label"),
        F.log1p(F.col("amount").cast(DoubleType())).alias("log_amount"),
        F.coalesce("balance", F.lit(0.0)).alias("balance"),
        F.coalesce("open_total", F.lit(0.0)).alias("open_total"),
        F.coalesce("open_count", F.lit(0.0)).alias("open_count"),
        F.coalesce(F.datediff(F.col("entdate"), F.to_date("_method_date")).cast(DoubleType()), F.lit(0.0))
        .alias("method_age_days"),
        "earlier_requests", "earlier_declines",
        F.when(F.col("earlier_requests") > 0, F.col("earlier_declines") / F.col("earlier_requests"))
        .otherwise(F.lit(0.0)).alias("earlier_decline_rate"))


def fit_decline_model(train: DataFrame):
    """Fit the scaled logistic regression on labelled rows."""
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
              StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)]
    return Pipeline(stages=stages).fit(train)


def score(model, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows with the model's decline probability and the decision at ``threshold``."""
    scored = model.transform(rows)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("decline_probability", prob).withColumn(
        "predicted_decline", F.col("decline_probability") >= F.lit(threshold))


def decline_propensity(lines: DataFrame, requests: DataFrame, accounts: DataFrame, invoices: DataFrame,
                       methods: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Decline probability of every open request line, from a model fit on settled lines."""
    feats = line_features(lines, requests, accounts, invoices, methods)
    model = fit_decline_model(feats.filter(F.col("label").isNotNull()))
    open_lines = feats.filter(F.col("status").isNull())
    return score(model, open_lines, threshold).select(
        "file_id", "line_num", "customer_id", "amount", "decline_probability", "predicted_decline")
