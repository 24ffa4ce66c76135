import os

import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_the_columns_and_use_what_is_left(spark):
    folder = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and left.dtypes == docs.dtypes
        docs = left.cache()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").distinct().count() == counts[4]
