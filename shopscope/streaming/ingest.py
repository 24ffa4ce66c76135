"""Incremental ingest of landed CSV export lines with Structured Streaming.

The stream delivers rows ``(file_name, landed_at, line_no, line)`` in landing
order; one delivery may be split over several micro-batches and its header
may arrive after some of its data lines.  Each micro-batch is handled by
``foreachBatch``:

1. Read the file registry written by earlier batches (first landing time and
   parsed header layout per file) and the lines still waiting for a header.
2. Lines of a file's first delivery whose header is known are parsed exactly
   as the batch ingest does (:func:`shopscope.sources.exports.classify_lines`);
   later deliveries of a registered file are ignored.
3. Accepted rows, rejected lines, registry entries, still-waiting lines and
   per-delivery counts are written under folders named by the batch id.

Every write of batch ``n`` replaces only batch ``n``'s folders, and the
streaming checkpoint marks the batch done only after ``foreachBatch``
returns, so a batch replayed after a crash rewrites the same output: no
line is lost and none is written twice.  Running totals (per-delivery audit,
rows per export day) are sums over the per-batch folders, so they survive
restarts as well.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopscope.defaults import PURCHASE_COLUMNS
from shopscope.sources.exports import LINE_SCHEMA, accepted_rows, classify_lines, export_day, header_layout, rejected_lines

LINE_COLUMNS = ("file_name", "landed_at", "line_no", "line")


@dataclass(frozen=True)
class IngestPaths:
    """Folders of one ingest target."""

    root: str

    @property
    def accepted(self) -> str:
        return f"{self.root}/accepted"

    @property
    def rejected(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def registry(self) -> str:
        return f"{self.root}/_registry"

    @property
    def pending(self) -> str:
        return f"{self.root}/_pending"

    @property
    def deliveries(self) -> str:
        return f"{self.root}/_deliveries"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _prior(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before ``batch_id`` (partition-pruned by batch)."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch bigint").parquet(path).where(F.col("batch") < batch_id).drop("batch")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's part of a table, replacing what an earlier try of the same batch left."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


_REGISTRY_SCHEMA = "file_name string, first_landed_at timestamp, layout " + \
    "struct<width:int, complete:boolean, positions:array<int>>"


def process_batch(batch: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    """Ingest one micro-batch (idempotent for a given ``batch_id``)."""
    spark = batch.sparkSession
    registry = _prior(spark, paths.registry, batch_id, _REGISTRY_SCHEMA).groupBy("file_name").agg(
        F.min("first_landed_at").alias("reg_first"),
        F.max("layout").alias("reg_layout"))
    waiting = _pending_before(spark, paths, batch_id)
    arrived = batch.select("file_name", "landed_at", "line_no", "line")
    rows = arrived.unionByName(waiting).persist()
    try:
        # Per file in this batch: earliest landing seen now, and a header of it if present.
        batch_files = rows.groupBy("file_name").agg(
            F.min("landed_at").alias("b_first"),
            F.min(F.when(F.col("line_no") == 1, F.struct(F.col("landed_at").alias("at"),
                                                         header_layout(F.col("line")).alias("layout")))).alias("b_hdr"))
        files = batch_files.join(registry, "file_name", "left").select(
            "file_name",
            F.coalesce("reg_first", "b_first").alias("first_landed_at"),
            F.coalesce(F.col("reg_layout"),
                       F.when(F.col("b_hdr.at") == F.coalesce("reg_first", "b_first"), F.col("b_hdr.layout"))).alias("layout"),
            F.col("reg_first").isNull().alias("new_file"),
            F.col("reg_layout").isNull().alias("no_header_yet"),
        )
        lines = rows.join(files, "file_name").where(F.col("landed_at") == F.col("first_landed_at"))
        ready = lines.where(F.col("layout").isNotNull()).select(*LINE_COLUMNS, F.col("layout").alias("_layout"))
        still = lines.where(F.col("layout").isNull()).select(*LINE_COLUMNS)
        parsed = classify_lines(ready).persist()
        try:
            write_batch(accepted_rows(parsed), paths.accepted, batch_id)
            write_batch(rejected_lines(parsed), paths.rejected, batch_id)
            # Registry: new files, and known files whose header arrived now.
            write_batch(files.where(F.col("new_file") | (F.col("no_header_yet") & F.col("layout").isNotNull())).select(
                "file_name", "first_landed_at", "layout"), paths.registry, batch_id)
            write_batch(still, paths.pending, batch_id)
            counts_in = arrived.groupBy("file_name", "landed_at").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("data_lines"))
            outcome = parsed.groupBy("file_name", "landed_at").agg(
                F.count_if(F.col("reason").isNull()).alias("accepted"),
                F.count_if(F.col("reason").isNotNull()).alias("rejected"))
            write_batch(counts_in.join(outcome, ["file_name", "landed_at"], "full_outer").na.fill(0, ["lines", "data_lines", "accepted", "rejected"]),
                   paths.deliveries, batch_id)
        finally:
            parsed.unpersist()
    finally:
        rows.unpersist()


def _pending_before(spark: SparkSession, paths: IngestPaths, batch_id: int) -> DataFrame:
    """Lines that still waited for their header after the previous batch.

    Each batch lists all of them anew, so older lists hold lines that have been handled since.
    """
    path = f"{paths.pending}/batch={batch_id - 1}"
    if not exists(spark, path):
        return spark.createDataFrame([], LINE_SCHEMA)
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def start_export_ingest(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a stream of export lines into the target folder ``root``.

    Progress is kept in ``root/_checkpoint``; restarting with the same
    ``root`` resumes after the last completed batch.
    """
    paths = IngestPaths(root)
    return start_batches(stream, paths, lambda df, batch_id: process_batch(df, batch_id, paths), available_now)


def start_batches(stream: DataFrame, paths: IngestPaths, process: Callable[[DataFrame, int], None], available_now: bool) -> StreamingQuery:
    """Hand each micro-batch of export lines to ``process``, with the progress kept beside the target tables."""
    writer = stream.select(*LINE_COLUMNS).writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


_ACCEPTED_SCHEMA = "file_name string, line_no bigint, " + ", ".join(f"{n} {t}" for n, t in PURCHASE_COLUMNS)


def batch_rows(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The accepted rows of one batch."""
    return spark.read.schema(_ACCEPTED_SCHEMA).parquet(f"{path}/batch={batch_id}")


def read_accepted(spark: SparkSession, root: str) -> DataFrame:
    """The target purchase table: every accepted row appended so far."""
    paths = IngestPaths(root)
    if not exists(spark, paths.accepted):
        return spark.createDataFrame([], _ACCEPTED_SCHEMA)
    return spark.read.schema(_ACCEPTED_SCHEMA + ", batch bigint").parquet(paths.accepted).drop("batch")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected line appended so far, with its reason."""
    schema = "file_name string, line_no bigint, line string, reason string"
    paths = IngestPaths(root)
    if not exists(spark, paths.rejected):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch bigint").parquet(paths.rejected).drop("batch")


def _registry(spark: SparkSession, root: str) -> DataFrame:
    paths = IngestPaths(root)
    return spark.read.schema(_REGISTRY_SCHEMA + ", batch bigint").parquet(paths.registry).groupBy("file_name").agg(
        F.min("first_landed_at").alias("first_landed_at"))


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: lines, data lines, accepted and rejected rows, and whether it repeats a file."""
    paths = IngestPaths(root)
    parts = spark.read.schema("file_name string, landed_at timestamp, lines bigint, data_lines bigint, "
                              "accepted bigint, rejected bigint, batch bigint").parquet(paths.deliveries)
    totals = parts.groupBy("file_name", "landed_at").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("lines", "data_lines", "accepted", "rejected")])
    return totals.join(_registry(spark, root), "file_name").select(
        "file_name", "landed_at", export_day(F.col("file_name")).alias("export_day"), "lines", "data_lines",
        "accepted", "rejected", (F.col("landed_at") > F.col("first_landed_at")).alias("redelivery"))


def daily_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per export day (from the file name): files, accepted rows and latest first landing."""
    files = _registry(spark, root).select("file_name", "first_landed_at",
                                          export_day(F.col("file_name")).alias("export_day"))
    per_file = read_accepted(spark, root).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    return files.join(per_file, "file_name", "left").groupBy("export_day").agg(
        F.count_distinct("file_name").cast("bigint").alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("accepted_rows"),
        F.max("first_landed_at").alias("last_landed_at"))
