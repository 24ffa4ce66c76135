"""Reading raw purchase CSV files into typed rows, with nothing lost on the way.

Every field is read as text: left to type inference, one ``NA`` turns a numeric
column into text, and a declared type turns ``$54`` into null without a word.
Records whose values fit their columns become typed rows.  Every other record is
kept apart as text, with the columns at fault, so each record of the files is in
exactly one of the two tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.defaults import PURCHASE_COLUMNS
from shopscope.functions.names import standardize_columns
from shopscope.sources.exports import NULL_TOKENS, typed_value


_MISFIT = "struct<column_name:string,data_type:string,value:string>"


@dataclass(frozen=True)
class CsvScan:
    """All records of the files: typed columns, and ``_file``, ``_misfits`` and ``_record`` for those that don't fit."""

    records: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Typed rows of the records whose values all fit."""
        return self.records.where(F.size("_misfits") == 0).drop("_file", "_misfits", "_record")

    @property
    def misfits(self) -> DataFrame:
        """The other records: ``file_name``, the texts at fault with their columns, and all fields as text by column name."""
        return self.records.where(F.size("_misfits") > 0).select(
            F.col("_file").alias("file_name"), F.col("_misfits").alias("misfits"), F.col("_record").alias("record"))

    def report(self) -> DataFrame:
        """How often each value that doesn't fit occurs, per column, for the repair of the files."""
        return self.misfits.select(F.inline("misfits")).groupBy("column_name", "data_type", "value").agg(F.count(F.lit(1)).alias("count"))


def scan_csv(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]] = PURCHASE_COLUMNS) -> CsvScan:
    """Read CSV files with a header line each; ``""`` inside quotes is one quote character.

    ``columns`` gives the type of columns by standardized name; others are text.
    Empty fields and missing-value tokens are null, quoted or not; all other text
    is kept as it is, with its outer spaces and line breaks.  Since quoted fields
    may hold line breaks, a file is read by one task: deliver large tables as
    many files.  A file whose header differs from the others' fails the read.
    """
    raw = (spark.read.option("header", True).option("enforceSchema", False).option("escape", '"').option("multiLine", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    names = standardize_columns(raw).columns
    types = {name: dict(columns).get(name, "string") for name in names}
    field = {name: F.col(f"_record.`{name}`") for name in names}
    text = {name: F.when(~field[name].isin(*NULL_TOKENS), field[name]) for name in names}
    value = {name: typed_value(text[name], types[name]) for name in names}
    faults = [F.when(text[name].isNotNull() & value[name].isNull(),
                     F.struct(F.lit(name).alias("column_name"), F.lit(types[name]).alias("data_type"), text[name].alias("value")))
              for name in names if types[name] != "string"]
    misfits = F.filter(F.array(*faults).cast(f"array<{_MISFIT}>"), lambda fault: fault.isNotNull())
    read = raw.toDF(*names).select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("_record"), F.input_file_name().alias("_file"))
    record = F.create_map(*[x for name in names for x in (F.lit(name), field[name])])
    return CsvScan(read.withColumn("_misfits", misfits).select(
        *[value[name].alias(name) for name in names], "_file", "_misfits", F.when(F.size("_misfits") > 0, record).alias("_record")))
