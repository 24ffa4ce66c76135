"""A dated history of customers' subscription and location, kept up to date as export files land.

The history alone cannot be corrected: once equal days have become one period, a
file that lands late and falls into it could not be told apart from the days
around it.  So the profile that each customer had on each day is kept beside it.
New files are merged into these days, and the periods are drawn from them anew.
Days are joined by a partial aggregate, and periods by a window per customer,
which holds one row per day on which the customer bought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.plans import publish
from shopscope.sources.exports import export_day, parse_exports

PROFILE = ("subscription_status", "location")


def profile_days(parsed: DataFrame) -> DataFrame:
    """``customer_id``, ``day`` and ``profile`` from classified export lines; rejected and anonymous ones are left out.

    Of several rows for a day, the one whose file landed last counts, then the
    larger file name, then the later line.
    """
    known = parsed.where(F.col("reason").isNull() & (F.col("customer_id") != 0))
    days = known.withColumn("day", export_day(F.col("file_name"))).where(F.col("day").isNotNull())
    return days.groupBy("customer_id", "day").agg(F.max(F.struct("landed_at", "file_name", "line_no", *PROFILE)).alias("profile"))


def merge_days(days: DataFrame, more: DataFrame) -> DataFrame:
    """Days of both tables; the order in which files are merged does not matter."""
    return days.unionByName(more).groupBy("customer_id", "day").agg(F.max("profile").alias("profile"))


def periods(days: DataFrame) -> DataFrame:
    """Days in a row with an equal profile as one period, from the first of them to the day before the next period."""
    by_day = Window.partitionBy("customer_id").orderBy("day")
    profile = F.struct(*[F.col(f"profile.{c}").alias(c) for c in PROFILE])
    starts = days.withColumn("_before", F.lag(profile).over(by_day)).where(~profile.eqNullSafe(F.col("_before")))
    following = F.date_sub(F.lead("day").over(by_day), 1)
    return starts.select("customer_id", *[F.col(f"profile.{c}").alias(c) for c in PROFILE], F.col("day").alias("valid_from"),
                         following.alias("valid_to"), following.isNull().alias("is_current"))


def update_profile_history(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Merge the files of ``lines`` that the tables in ``root`` don't hold yet, and return the history.

    Later deliveries of a file are ignored.  The new tables appear together, so
    a run that fails leaves the earlier history, and its repetition merges the
    same files.
    """
    files, days = (publish.latest_version(spark, root, name) for name in ("files", "days"))
    if files is not None:
        lines = lines.join(files, "file_name", "left_anti")
    landed = lines.select("file_name").distinct()
    found = profile_days(parse_exports(lines))
    merged = found if days is None else merge_days(days, found)
    return publish.publish_version(spark, {"files": landed if files is None else files.unionByName(landed), "days": merged,
                                           "history": lambda written: periods(written["days"])}, root)["history"]
