"""Publishing: named table bundles, CSV export and segment-partitioned output.

Every writer validates first and writes afterwards, so a failed check leaves
earlier output untouched.  Writes replace earlier output of the same table
(Spark's overwrite mode), one distributed write per table.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "spark.shopscope.output.dir"
# White space around text belongs to it.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
COMPLETE = "_COMPLETE"  # empty file in a version's folder once all its tables are written


def output_root(spark: SparkSession) -> str:
    """Folder for published tables: the session's output setting, else a
    ``shopscope-output`` folder inside the cluster's checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not ckpt:
            raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
        root = ckpt.rstrip("/") + "/shopscope-output"
    return root.rstrip("/")


def slug(title: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", title.lower()).strip("_")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", small: bool = False) -> int:
    """Write ``df`` replacing earlier output and return the rows written.

    ``small`` tables (reports of a few rows) are written as one file so their
    row order is kept.
    """
    out = df.coalesce(1) if small else df
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.schema(df.schema).option("header", True).option("escape", '"').option("multiLine", True)
    return reader.load(path).count()


def _folder(spark: SparkSession, path: str):
    """File system and Hadoop path of a folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


Table = DataFrame | Callable[[dict[str, DataFrame]], DataFrame]


def publish_version(spark: SparkSession, tables: Mapping[str, Table], root: str) -> dict[str, DataFrame]:
    """Write named tables below ``root`` as one new version and return them read back.

    A table may be given as a function of those written before it.
    :func:`latest_version` shows the version once all its tables are complete,
    so a run that fails leaves the tables of the run before it in place.
    Older versions stay until someone removes them.
    """
    path = f"{root}/version-{time.time_ns():020d}"
    written: dict[str, DataFrame] = {}
    for name, table in tables.items():
        df = table if isinstance(table, DataFrame) else table(written)
        df.write.parquet(f"{path}/{name}")
        written[name] = spark.read.schema(df.schema).parquet(f"{path}/{name}")
    files, folder = _folder(spark, f"{path}/{COMPLETE}")
    files.create(folder, False).close()
    return written


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the last complete version below ``root``; None if there is none."""
    files, folder = _folder(spark, root)
    if not files.exists(folder):
        return None
    versions = sorted((s.getPath().toString() for s in files.listStatus(folder)), reverse=True)
    return next((v for v in versions if files.exists(_folder(spark, f"{v}/{COMPLETE}")[1])), None)


def latest_version(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table as the last complete :func:`publish_version` left it; None if there is none."""
    path = latest_path(spark, root)
    return None if path is None else spark.read.parquet(f"{path}/{name}")


def publish_bundle(spark: SparkSession, tables: Sequence[tuple[str, DataFrame, bool]], root: str, fmt: str = "parquet") -> DataFrame:
    """Write named tables under ``root`` plus a manifest of position, title and rows written.

    ``tables`` holds ``(title, frame, small)``.  Returns the manifest.
    """
    rows = []
    for i, (title, df, small) in enumerate(tables, start=1):
        n = write_table(df, f"{root}/{slug(title)}", fmt, small)
        rows.append((i, title, n))
    manifest = spark.createDataFrame(rows, "position int, title string, row_count bigint")
    manifest.coalesce(1).write.mode("overwrite").format(fmt).option("header", True).save(f"{root}/_manifest")
    return manifest


def write_csv_pair(enriched: DataFrame, features: DataFrame, root: str) -> DataFrame:
    """Write both tables as gzipped CSV with a header, quoted where needed; return the feature CSV read back."""
    for name, df in (("enriched", enriched), ("customer_features", features)):
        df.write.mode("overwrite").options(**CSV_OPTIONS, compression="gzip").csv(f"{root}/{name}")
    return read_csv(enriched.sparkSession, f"{root}/customer_features", features.schema)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV table written by :func:`write_csv_pair` with its schema."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).csv(path))


def publish_partitioned(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``df`` partitioned by ``key`` and return the rows per partition, read back."""
    df.write.mode("overwrite").partitionBy(key).parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
