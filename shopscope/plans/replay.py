"""Repair of export lines that were set aside, and their move to the ingested purchases.

An ingest leaves two tables: accepted rows and quarantined lines.  A replay adds a
small version below that ingest, with all rows recovered so far and the lines that
remain.  Both appear at once, so each line is in exactly one of the two tables
whenever a run ends or fails, and the accepted rows are never written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.plans import publish
from shopscope.sources.exports import accepted_rows, classify_lines, header_layout

KEY = ["file_name", "line_no"]


def plain_amount(text: Column) -> Column:
    """An amount without its leading ``$`` and without decimals that are all zero; nothing is rounded."""
    return F.regexp_replace(F.regexp_replace(text, r"^\$", ""), r"\.0+\z", "")


def recovered_rows(quarantine: DataFrame, lines: DataFrame) -> DataFrame:
    """Purchase rows of the quarantined lines whose amount was only written differently.

    ``lines`` are the landed export lines; only their headers are read.
    """
    first = F.min(F.struct("landed_at", "line"))
    headers = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(first.alias("first")).select(
        "file_name", "first.landed_at", header_layout(F.col("first.line")).alias("_layout"))
    mended = quarantine.where(F.col("reason") == "bad_value").join(headers, "file_name")
    return accepted_rows(classify_lines(mended, {"purchase_amount_usd": plain_amount}))


def _tables(spark: SparkSession, root: str) -> tuple[str, DataFrame | None, DataFrame]:
    ingest = publish.latest_path(spark, root)
    if ingest is None:
        raise ValueError(f"nothing was ingested to {root} yet")
    recovered, remaining = (publish.latest_version(spark, f"{ingest}/replays", name) for name in ("recovered", "quarantine"))
    return ingest, recovered, spark.read.parquet(f"{ingest}/quarantine") if remaining is None else remaining


def ingested_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows of the last ingest, and those recovered since."""
    ingest, recovered, _ = _tables(spark, root)
    accepted = spark.read.parquet(f"{ingest}/accepted")
    return accepted if recovered is None else accepted.unionByName(recovered)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the last ingest that are still set aside."""
    return _tables(spark, root)[2]


def replay_quarantine(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Recover what can be repaired and return all rows recovered from the last ingest; repeating it adds nothing."""
    ingest, recovered, quarantine = _tables(spark, root)
    found = recovered_rows(quarantine, lines)
    return publish.publish_version(spark, {
        "new": found,
        "recovered": lambda written: written["new"] if recovered is None else recovered.unionByName(written["new"]),
        "quarantine": lambda written: quarantine.join(written["new"], KEY, "left_anti"),
    }, f"{ingest}/replays")["recovered"]
