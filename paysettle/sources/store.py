"""Output tables of a run.

Parquet tables cannot be updated in place, so a job writes the next state of a table
(or the rows it adds) as a new table inside its own run folder and reads it back.  A
table is complete once Spark's commit has finished; a job writes its status tables
last, so a reader that sees them sees the rest of the run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from paysettle.session import new_run_dir


class RunStore:
    """A folder holding the tables one run writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "RunStore":
        """A store in a new folder under the session's shared work folder."""
        return cls(spark, new_run_dir(spark, name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, mode: str = "errorifexists") -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back from storage."""
        df.write.mode(mode).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))  # without a job that looks for the schema

    def write_many(self, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables at once; each is its own Spark job.

        Jobs submitted from several threads run side by side in one session, which
        keeps the cluster busy when each table alone is small.
        """
        if len(frames) <= 1:
            return {name: self.write(name, df) for name, df in frames.items()}
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            futures = {name: pool.submit(self.write, name, df) for name, df in frames.items()}
            return {name: f.result() for name, f in futures.items()}

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)
