"""Scoring of store purchases as their export files land, by fixed statistics.

The statistics of a purchase table (median rating, ranges and tier cut points) are
stored with the target tables when the first stream starts, and later starts read
them there.  A row's scores depend on that row and these statistics alone, so the
size of batches, the order of files, restarts and redeliveries change nothing.

Each micro-batch is ingested as :mod:`shopscope.streaming.ingest` does; its accepted
rows are then scored, or set aside with the reason, in folders of the same batch.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopscope.operators.features import reason_without_value
from shopscope.plans.enrich import RATING, EnrichmentStats, with_features
from shopscope.streaming.ingest import IngestPaths, batch_rows, exists, process_batch, start_batches, write_batch

SCORED = ("file_name", "line_no", "customer_id", "is_promo_dependent", "purchase_freq_numeric", "estimated_clv_proxy", "value_composite",
          "value_tier", "satisfaction_flag", "is_subscriber", "loyalty_score_value", "loyalty_score_behavior", "customer_segment")


def fixed_statistics(spark: SparkSession, root: str, stats: EnrichmentStats) -> EnrichmentStats:
    """The statistics stored in ``root``; where there are none yet, ``stats`` are stored."""
    path = f"{root}/_statistics"
    if not exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(json.dumps(asdict(stats)),)], "statistics string").coalesce(1).write.mode("overwrite").text(path)
    stored = json.loads(spark.read.text(path).first()[0])
    return EnrichmentStats(**{**stored, "ranges": {k: tuple(v) for k, v in stored["ranges"].items()}, "cut_points": tuple(stored["cut_points"])})


def reason_not_scored() -> Column:
    """Why a purchase row cannot be scored; null if it can."""
    return F.coalesce(F.when(F.col("customer_id").isNull(), "no customer_id"), reason_without_value())


def score_rows(rows: DataFrame, stats: EnrichmentStats) -> DataFrame:
    """Scores of purchase rows that have all they need; values outside the fixed ranges are not clipped."""
    rated = rows.withColumn(RATING, F.coalesce(RATING, F.lit(stats.median_rating).cast("double")))
    return with_features(rated, stats).select(*SCORED)


def start_export_scoring(stream: DataFrame, root: str, stats: EnrichmentStats, available_now: bool = True) -> StreamingQuery:
    """Ingest and score a stream of export lines into tables below ``root``; restarting with the same ``root`` resumes."""
    fixed = fixed_statistics(stream.sparkSession, root, stats)
    paths = IngestPaths(root)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, paths)
        rows = batch_rows(batch.sparkSession, paths.accepted, batch_id).withColumn("reason", reason_not_scored())
        write_batch(score_rows(rows.where("reason IS NULL"), fixed), f"{root}/scored", batch_id)
        write_batch(rows.where("reason IS NOT NULL"), f"{root}/not_scored", batch_id)

    return start_batches(stream, paths, score_batch, available_now)


def read_scored(spark: SparkSession, root: str) -> DataFrame:
    """All rows scored so far."""
    return spark.read.parquet(f"{root}/scored").select(*SCORED)


def read_not_scored(spark: SparkSession, root: str) -> DataFrame:
    """All accepted rows that could not be scored, with the ``reason``."""
    return spark.read.parquet(f"{root}/not_scored").drop("batch")
