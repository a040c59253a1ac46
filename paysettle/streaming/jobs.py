"""Incremental jobs over arriving files: statement loading, resent-file detection and
reply settlement.

Each job is a Structured Streaming query over landed-file rows (the ``binaryFile``
source over a landing folder, or a folder of landed-file snapshots) whose
``foreachBatch`` runs the batch job on the new files against the state written by
earlier batches.  The file source's checkpoint records every file handed out, so a
file is never delivered twice; batch commits make the outputs exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysettle.operators import ingest as ig
from paysettle.plans import settlement, statements
from paysettle.sources.files import LANDED_SCHEMA
from paysettle.sources.store import RunStore
from paysettle.sources.tables import Tables, table_path
from paysettle.streaming.batches import BatchStore, committed_batches, is_committed, read_committed

DEFAULT_AS_OF = statements.DEFAULT_AS_OF
ARRIVAL = ("modification_time", "path", "line_no")


def snapshot_stream(spark: SparkSession, folder: str, pattern: str = "landed_files*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed-file rows from the Parquet snapshot files under ``folder`` as they appear.

    ``pattern`` selects the snapshot files by name, in any sub-folder.
    """
    reader = (spark.readStream.schema(LANDED_SCHEMA).option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", "true").option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---- statements ----------------------------------------------------------------------

def _ingest_handler(store_root: str, as_of: str, cash_root: str = ig.CASH_ROOT):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = RunStore(spark, store_root)
        if is_committed(store, batch_id):
            return
        seen = read_committed(store, "loaded_files", "path string")
        new = (batch.filter(F.col("path").startswith(cash_root))
               .join(seen.select("path"), "path", "left_anti")
               .dropDuplicates(["path"]))
        # Rejected headers took ids too, so the next ids start above both tables.
        existing = (read_committed(store, "payment_files", "file_id bigint").select("file_id")
                    .unionByName(read_committed(store, "rejected_headers", "file_id bigint").select("file_id")))
        out = BatchStore(spark, store_root, batch_id)
        loaded = statements.ingest_statements(new, as_of, out, existing_files=existing, order=ARRIVAL,
                                              cash_root=cash_root)
        out.write("loaded_files", loaded.files.select("path", "modification_time", "skipped"))
        out.commit()
    return handle


def ingest_statements_incremental(stream: DataFrame, store_root: str, checkpoint: str,
                                  as_of: str = DEFAULT_AS_OF, cash_root: str = ig.CASH_ROOT) -> None:
    """Load statement files under ``cash_root`` as they arrive; ids follow arrival order.

    Tables in the store: ``payment_files``, ``customer_payments``, ``quarantine``,
    ``load_log``, ``loaded_files``, one ``batch_id``/``attempt`` folder per micro-batch.
    """
    _run(stream, _ingest_handler(store_root, as_of, cash_root), checkpoint)


def loaded_payments(spark: SparkSession, store_root: str) -> DataFrame:
    """Every accepted payment loaded so far by the incremental job."""
    store = RunStore(spark, store_root)
    return read_committed(store, "customer_payments").select(
        "path", "line_no", "file_id", "line_num", "amount", "phone_number", "custcode")


def run_ingest_statements_incremental(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stream the landed files of ``root``, stop, and start again: nothing loads twice."""
    run = RunStore.fresh(spark, "ingest-stream")
    for _ in range(2):
        ingest_statements_incremental(_landed_stream(spark, root), run.path("store"),
                                      run.path("checkpoint"), as_of)
    return loaded_payments(spark, run.path("store"))


def _landed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The landed-file table of ``root``, one Parquet file or a folder of them, as a stream of its files."""
    folder, name = table_path(root, "landed_files").rsplit("/", 1)
    # A stream takes a single file only when its path is a pattern.
    return snapshot_stream(spark, f"{folder}/{{{name}}}", "*")


# ---- resent files --------------------------------------------------------------------

def _fingerprint_handler(store_root: str, as_of: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = RunStore(spark, store_root)
        if is_committed(store, batch_id):
            return
        seen = read_committed(store, "fingerprints", "path string")
        new = (batch.filter(F.col("path").startswith(ig.CASH_ROOT))
               .join(seen.select("path").distinct(), "path", "left_anti")
               .dropDuplicates(["path"]))
        loaded = statements.ingest_statements(new, as_of)
        heads = loaded.payment_files.select("file_id", "path", "line_no", "modification_time")
        prints = (loaded.payments.groupBy("file_id")
                  .agg(F.sum("amount").cast("decimal(18,2)").alias("amount_sum"),
                       F.count(F.lit(1)).alias("line_count")))
        out = BatchStore(spark, store_root, batch_id)
        out.write("fingerprints", heads.join(prints, "file_id").drop("file_id"))
        out.commit()
    return handle


def first_of_fingerprints(prints: DataFrame) -> DataFrame:
    """For every header, the earliest header (arrival order, then line) with its fingerprint.

    A grouped minimum over the fingerprint, so a group of many copies is reduced on
    the map side.
    """
    order = F.struct("modification_time", "path", "line_no")
    first = prints.groupBy("amount_sum", "line_count").agg(F.min(order).alias("_first"))
    return (prints.join(first, ["amount_sum", "line_count"])
            .select("path", "line_no", "amount_sum", "line_count",
                    F.col("_first.path").alias("first_path"), F.col("_first.line_no").alias("first_line_no"),
                    (~((F.col("_first.path") == F.col("path")) & (F.col("_first.line_no") == F.col("line_no"))))
                    .alias("resent")))


def run_detect_resent_files_across_runs(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fingerprints of all files seen so far are the state; the result is over all of them."""
    run = RunStore.fresh(spark, "resent-stream")
    for _ in range(2):
        _run(_landed_stream(spark, root), _fingerprint_handler(run.path("store"), as_of),
             run.path("checkpoint"))
    prints = read_committed(RunStore(spark, run.path("store")), "fingerprints")
    return first_of_fingerprints(prints.drop("batch_id"))


# ---- replies ---------------------------------------------------------------------------

def current_tables(t: Tables, store: RunStore) -> Tables:
    """The base tables with every committed batch's changes applied, latest batch first."""
    def latest(name: str, keys: list[str]) -> DataFrame | None:
        rows = read_committed(store, name)
        if rows is None:
            return None
        w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
        return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")

    from paysettle.operators import merge
    frames = {}
    changes = latest("invoice_changes", ["ohxact"])
    advances = read_committed(store, "advances")
    if changes is not None:
        frames["invoices"] = merge.merge_invoices(t.invoices, changes, advances.drop("batch_id"))
    balances = latest("balance_changes", ["customer_id"])
    if balances is not None:
        frames["billing_accounts"] = merge.merge_accounts(t.billing_accounts, balances)
    settled = latest("settled_lines", ["file_id", "line_num"])
    if settled is not None:
        frames["card_request_lines"] = merge.merge_request_lines(t.card_request_lines, settled)
    closed = latest("closed_requests", ["file_id"])
    if closed is not None:
        frames["card_requests"] = merge.merge_requests(t.card_requests, closed)
    return t.with_tables(**frames)


def _settle_handler(root: str, store_root: str, as_of: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = RunStore(spark, store_root)
        if is_committed(store, batch_id):
            return
        state = current_tables(Tables(spark, root), store).with_tables(landed_files=batch.dropDuplicates(["path"]))
        receipts = read_committed(store, "cash_receipts")
        base_caxact = receipts.agg(F.max("caxact")) if receipts is not None else None
        out = BatchStore(spark, store_root, batch_id)
        settlement.settle_responses(state, out, as_of, base_caxact)
        out.commit()
    return handle


def settle_responses_incremental(stream: DataFrame, root: str, store_root: str, checkpoint: str,
                                 as_of: str = DEFAULT_AS_OF) -> None:
    """Settle replies as they land; each batch sees the effects of all earlier ones."""
    _run(stream, _settle_handler(root, store_root, as_of), checkpoint)


def run_settle_responses_incremental(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stream the landed replies of ``root``, stop, and start again: nothing settles twice."""
    run = RunStore.fresh(spark, "settle-stream")
    for _ in range(2):
        settle_responses_incremental(_landed_stream(spark, root), root, run.path("store"),
                                     run.path("checkpoint"), as_of)
    settled = read_committed(RunStore(spark, run.path("store")), "settled_lines")
    return settled.select(*settlement.SETTLED_COLUMNS)


__all__ = ["snapshot_stream", "ingest_statements_incremental", "settle_responses_incremental",
           "first_of_fingerprints", "current_tables", "committed_batches"]
