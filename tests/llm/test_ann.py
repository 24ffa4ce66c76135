import numpy as np

from pyspark.sql import functions as F

from shopscope.llm.ann import nearest


def brute(ids, vectors, k):
    found = {}
    for q, v in zip(ids, vectors):
        if q % 20 == 0:
            scores = vectors @ v
            order = [i for i in np.lexsort((ids, -np.round(scores, 12))) if ids[i] != q][:k]
            found[q] = ids[order].tolist()
    return found


def test_recall_and_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(6, 16))[rng.integers(0, 6, 3000)]
    vectors[100:200] = vectors[100]
    ids = rng.permutation(3000)
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [1.0] * 15 + [None]), (5060, [float("nan")] * 16), (5080, [float("inf")] * 16),
           (5100, []), (5120, [1.0] * 3), (None, [1.0] * 16)]
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)] + odd, "vec_id long, embedding array<double>")
    rows = nearest(table, F.col("vec_id") % 20 == 0).toPandas().sort_values(["query_id", "rank"])
    found, wanted = rows.groupby("query_id")["vec_id"].apply(list), brute(ids, vectors, 20)
    assert set(found.index) == set(wanted) and all(len(v) == 20 for v in found)
    assert np.mean([len(set(found[q]) & set(wanted[q])) / 20 for q in wanted]) > 0.9
    copies = sorted(ids[100:200].tolist())
    for q in copies:
        if q % 20 == 0:
            first = [i for i in copies if i != q][:20]
            if set(wanted[q]) <= set(copies):
                assert found[q] == first


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [0.5, -1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert nearest(few.where("vec_id > 5"), F.col("vec_id") == 0).collect() == []
