"""Nearest vectors against brute force, and classifiers on labels that one word decides; all rows are made up."""

import numpy as np

from starmart.llm import nearest, quality, toxicity


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=4).tolist()) for i in range(60)]
    vectors += [(60, vectors[0][1]), (61, vectors[0][1]), (62, None), (63, [0.0] * 4), (64, [1.0, None, 0.0, 0.0]), (65, [float("nan")] * 4)]
    found = nearest.find_nearest(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), "vec_id = 0", k=3).orderBy("rank").collect()
    assert [r["vec_id"] for r in found[:2]] == [60, 61] and found[0].score == 0
    assert all(r["vec_id"] < 62 for r in found) and len(found) == 3


def test_classifiers_learn_a_word(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(["red", "green", "blue", "grey"], 20)) + (" marker" if i % 2 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i, _ in rows], "doc_id long, quality int, toxic int")
    for score in (toxicity.score_toxicity, quality.score_quality):
        scored = score(docs, labels).collect()
        right = [r.predicted == r.doc_id % 2 for r in scored if r.held_out and r.doc_id < 400]
        assert len(scored) == 401 and np.mean(right) > 0.95


def test_small_tables_give_all_candidates(spark):
    rng = np.random.default_rng(3)
    for n in (2, 8, 14, 40):
        vectors = [(i, rng.normal(size=8).tolist()) for i in range(n)]
        found = nearest.find_nearest(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), "vec_id = 0").orderBy("rank").collect()
        exact = sorted(range(1, n), key=lambda i: np.linalg.norm(np.subtract(vectors[i][1], vectors[0][1])))
        assert [r.vec_id for r in found] == exact[:10]
