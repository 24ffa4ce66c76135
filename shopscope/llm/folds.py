"""Which labelled documents a model may learn from, and which are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
HELD_OUT = 0  # never used for learning
CALIBRATION = 1  # sets the scale of the scores
# The other folds fit the model.


def fold(doc_id: Column) -> Column:
    """Fold of a document, from 0 to 4, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def training_labels(labels: DataFrame, name: str) -> DataFrame:
    """``doc_id``, ``label`` (0 or 1) and ``fold`` of the labels to learn from.

    Null ids and labels are left out; of several labels for a document the
    largest counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(name).isNotNull())
    return (known.groupBy("doc_id").agg(F.max(F.col(name)).cast("int").alias("label"))
            .withColumn("fold", fold(F.col("doc_id")).cast("int")).where(F.col("fold") != HELD_OUT))
