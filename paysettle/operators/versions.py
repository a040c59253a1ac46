"""Current rows of versioned master data.

Each customer has few versions, so a rank per customer is cheap; Spark plans
``rank() == 1`` as a group limit that drops the other rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_payment_method(methods: DataFrame) -> DataFrame:
    """The version with the highest ``seq_id`` per customer, whatever its type.

    The choice comes before any test of type or card, and tied rows all stay.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("seq_id").desc())
    return (methods.select("customer_id", "seq_id", "payment_type", "bankaccno")
            .dropDuplicates()
            .withColumn("_rank", F.rank().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


LATEST_PAYMENT_METHOD_SQL = """
SELECT DISTINCT customer_id, seq_id, payment_type, bankaccno
FROM payment_methods m
WHERE seq_id = (SELECT max(seq_id) FROM payment_methods x WHERE x.customer_id = m.customer_id)
"""


def latest_contract_contact(contacts: DataFrame) -> DataFrame:
    """The contract contact with the highest ``ccseq`` per customer.

    The contract filter comes first, so a newer non-contract contact never hides it.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("ccseq").desc())
    return (contacts.filter(F.col("cccontract") == "X")
            .select("customer_id", "ccseq", "cclname", "ccfname")
            .dropDuplicates(["customer_id", "ccseq"])
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


LATEST_CONTRACT_CONTACT_SQL = """
SELECT DISTINCT customer_id, ccseq, cclname, ccfname
FROM contacts c
WHERE cccontract = 'X'
  AND ccseq = (SELECT max(ccseq) FROM contacts x
               WHERE x.customer_id = c.customer_id AND x.cccontract = 'X')
"""


def gl_currency(currency_versions: DataFrame) -> DataFrame:
    """Ledger currencies: per ``fc_id``, its highest version among rows flagged ``X``.

    Settlement needs exactly one row here.
    """
    flagged = currency_versions.filter(F.col("gl_curr") == "X")
    return flagged.groupBy("fc_id").agg(F.max("version").alias("version"))


GL_CURRENCY_SQL = """
SELECT fc_id, max(version) AS version
FROM currency_versions WHERE gl_curr = 'X' GROUP BY fc_id
"""
