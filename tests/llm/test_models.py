"""Whitening and the quality classifier against direct calculations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import jobs, quality_model, whitening
from quarry.llm.sums import summed_array


def test_minres_solves_every_column():
    rng = np.random.default_rng(2)
    half = rng.normal(size=(30, 30))
    symmetric = half + half.T  # neither positive nor negative definite
    right = rng.normal(size=(30, 4))
    right[:, 2] = 0
    found = whitening.minres(lambda x: symmetric @ x, right, 60, 1e-12)
    assert np.allclose(found, np.linalg.solve(symmetric, right), atol=1e-6)


@pytest.mark.parametrize("width, scale", [(200, 0.0), (200, 1.0), (64, 0.3), (3, 0.0), (1, 0.0)])
def test_components_reach_double_precision(width, scale):
    rng = np.random.default_rng(3)
    table = rng.normal(size=(2000, width)) / (1 + np.arange(width)) ** scale
    covariance = table.T @ table / len(table)
    values, axes = whitening.leading_components(lambda x: covariance @ x, width, 20)
    largest = np.linalg.eigvalsh(covariance)[::-1][:20]
    assert np.abs(values - largest).max() <= 1e-13 * largest[0]
    assert np.abs(covariance @ axes - axes * values).max() <= 1e-12 * largest[0]
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() <= 1e-13


def test_whitened_vectors_equal_a_direct_solution(spark):
    rng = np.random.default_rng(4)
    table = (rng.normal(size=(400, 12)) * np.arange(1, 13)).round().astype(int) + 1_000_000
    table[:, 11] = table[:, 0]  # one component without variance
    table[7] = table[8]
    rows = [(i, v.tolist(), i) for i, v in enumerate(table)] + [(900, None, 0), (901, [], 0), (902, [None] * 12, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, n long")
    found = whitening.whitened_vectors(vectors, components=12).toPandas()
    assert set(found["component"]) == set(range(1, 12)) and set(found["vec_id"]) == set(range(400))

    centred = table - table.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    values, axes = values[::-1][:11], axes[:, ::-1][:, :11]
    expected = centred @ axes / np.sqrt(values)
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    deviations = dict(zip(found["vec_id"], map(int, found["deviation"])))
    assert [deviations[i] for i in range(400)] == ((400 * table - table.sum(axis=0)) ** 2).sum(axis=1).tolist()
    share = found.drop_duplicates("component").sort_values("component")["explained"].to_numpy(float)
    assert np.allclose(share, values / centred.var(axis=0).sum(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, vector array<long>"
    for rows in ([], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6]), (None, [5, 6])]):
        assert whitening.whitened_vectors(spark.createDataFrame(rows, schema)).count() == 0
    with pytest.raises(ValueError, match="length"):
        whitening.whitened_vectors(spark.createDataFrame([(1, [5, 6]), (2, [5])], schema))


def test_sums_over_many_partitions(spark):
    rows = spark.range(1000, numPartitions=40).select(F.array(F.col("id").cast("double"), F.lit(1.0)).alias("v"))
    assert summed_array(rows, lambda v: v.T @ v, (2, 2)).tolist() == [[332833500.0, 499500.0], [499500.0, 1000.0]]
    assert summed_array(rows.where("v[0] < 0"), lambda v: v.sum(), (1,)).tolist() == [0.0]


def test_quality_is_learned_from_statistics(spark, tmp_path):
    rng = random.Random(6)
    vowels, rest = "aeiou", "bcdfghlmnprst"

    def prose(n):
        words = ("".join(rng.choice(rest) + rng.choice(vowels) for _ in range(rng.randint(1, 4))) for _ in range(n))
        return " ".join(words) + "."

    def junk(n):  # made up: symbols after every word, or one word over and over
        return prose(n).replace(" ", "&&% ") if rng.random() < 0.5 else "spam " * n

    good = [rng.random() < 0.7 for _ in range(600)]
    texts = [(prose if g else junk)(rng.randint(20, 120)) for g in good] + [None, "", "x" * 100_000]
    docs = [(i, t, 0.0) for i, t in enumerate(texts)]
    labels = [(i, int(g), 1) for i, g in enumerate(good)] + [(5, None, 1), (None, 1, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, score double").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in jobs.quality_scores_job(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    unseen = [i for i in range(600) if found[i].held_out]
    assert len(unseen) > 80
    assert sum(found[i].predicted == good[i] for i in unseen) >= 0.97 * len(unseen)


def test_without_labels_every_score_is_one_half(spark):
    table = spark.createDataFrame([(quality_model.text_statistics("a text"), None)], "statistics array<double>, quality int")
    model = quality_model.fit_quality(table)
    assert [r[0] for r in table.select(model.score(F.col("statistics"))).collect()] == [0.5]
