"""Reading the billing tables from a folder of Parquet tables.

A folder holds one table per name, either ``name.parquet`` or a ``name`` folder of
Parquet files written by an earlier job.  Reads are lazy, so column pruning and
filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BILLING_TABLES = (
    "landed_files", "billing_accounts", "payment_methods", "contacts", "invoices",
    "contract_services", "card_requests", "card_request_lines", "card_products",
    "price_groups", "bank_errors", "currency_versions",
)


def table_path(root: str, name: str) -> str:
    """Location of a table under ``root``: ``name.parquet`` when it exists, else ``name``."""
    root = root.rstrip("/")
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" not in root and not os.path.exists(f"{local}/{name}.parquet") \
            and os.path.exists(f"{local}/{name}"):
        return f"{root}/{name}"
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the billing tables of one folder: ``Tables(spark, root).invoices``."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A view of the same folder with some tables replaced."""
        merged = dict(self._cache)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)
