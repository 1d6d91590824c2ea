import numpy as np

from cardsleuth.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, rank int"


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(13)
    centres = rng.normal(size=(12, 32))
    made = centres[rng.integers(0, 12, 5000)] + rng.normal(size=(5000, 32))
    made *= rng.uniform(0.5, 2, 5000)[:, None]  # lengths differ, so the nearest are not the most similar
    made = made.astype(np.float32)
    made[100:160] = made[7]  # repeated vectors: ties go to the smaller id
    rows = [(i, v.tolist(), 0) for i, v in enumerate(made)]
    odd = [(9000, None, 0), (9020, [0.0] * 32, 0), (9040, [float("nan")] * 32, 0), (9060, [None] + [1.0] * 31, 0), (9080, [float("inf")] * 32, 0)]
    out = nearest(spark.createDataFrame(rows + odd, SCHEMA), "vec_id % 20 = 0").toPandas().sort_values(["query_id", "rank"])
    assert set(out.query_id) == set(range(0, 5000, 20)) and (out.groupby("query_id").size() == 20).all()
    exact = made.astype(float)
    hits = 0
    for query, own in out.groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        assert np.allclose(own.score, scores[own.vec_id]) and query not in set(own.vec_id)
        assert own["rank"].tolist() == list(range(1, 21))
        assert list(zip(-own.score, own.vec_id)) == sorted(zip(-own.score, own.vec_id))
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(5000), -scores))[:20]) & set(own.vec_id))
    assert hits / len(out) >= 0.9


def test_few_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [2.0, 0.0], 0), (2, [0.5, 1.0], 0), (20, [1.0], 0)], SCHEMA)
    out = [(r.query_id, r.rank, r.vec_id, r.score) for r in nearest(rows, "vec_id % 20 = 0").collect()]
    assert sorted(out) == [(0, 1, 1, 2.0), (0, 2, 2, 0.5)]
    assert nearest(rows.limit(0), "vec_id % 20 = 0").count() == 0
