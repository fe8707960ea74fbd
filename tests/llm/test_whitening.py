"""Whitening against numpy, on small made-up vectors."""

import numpy as np
import pytest

from farelens.llm.whitening import whiten_vectors, whitened_embeddings

SCHEMA = "vec_id long, x array<bigint>, n string, name string, times int"


def made_up_vectors():
    draw = np.random.default_rng(5)
    x = np.floor(40 * draw.normal(size=(60, 5)) @ draw.normal(size=(5, 5))).astype(int) + 1_000_000
    return [x[i].tolist() for i in [*range(60), *[7] * 40, 3]]  # one vector has 41 rows


@pytest.mark.parametrize("repeats_count", [True, False])
def test_result_equals_the_plain_computation(spark, repeats_count):
    good = made_up_vectors()
    odd = [None, [1, 2, None, 4, 5], [1, 2, 3], []]
    rows = [(i, v, "n", "name", 1) for i, v in enumerate(good + odd)] + [(0, good[0], "n", "name", 1)]
    good.append(good[0])
    got = whiten_vectors(spark.createDataFrame(rows, SCHEMA), 3, repeats_count).collect()
    x = np.array(good)
    fit = x if repeats_count else np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    want = (x - fit.mean(axis=0)) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    ids = [*range(len(good) - 1), 0]
    by_id = {row.vec_id: row for row in got}
    assert sorted(row.vec_id for row in got) == sorted(ids)
    whitened = np.array([by_id[i].whitened for i in ids])
    whitened *= np.sign((whitened * want).sum(axis=0))
    assert np.allclose(whitened, want, atol=1e-9)
    assert all(int(by_id[i].deviation) == int(((len(fit) * v - fit.sum(axis=0)) ** 2).sum()) for i, v in zip(ids, x, strict=True))
    assert np.allclose(got[0].explained, values[::-1][:3] / values.sum()) and got[0].identity_error < 1e-9 and got[0].n == len(fit)


def test_components_without_variance_have_no_value(spark):
    rows = [(i, [i, 2 * i, 5], "", "", 0) for i in range(9)]
    got = whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(row.whitened[0] is not None and row.whitened[1:] == [None, None] for row in got) and got[0].identity_error < 1e-9
    same = whiten_vectors(spark.createDataFrame([(1, [4, 4], "", "", 0)] * 3, SCHEMA)).collect()
    assert [(row.whitened, row.explained, int(row.deviation)) for row in same] == [([None, None], [0.0, 0.0], 0)] * 3
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_embeddings_with_gaps_are_left_out(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    vectors = [[0.5, -0.25], [0.1, 0.9], [-0.3, 0.2], [nan, 1.0], [inf, 1.0], [-inf, 1.0], [None, 1.0], None]
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((row.vec_id, row.component) for row in got) == [(i, c) for i in range(3) for c in (1, 2)]
    x = np.floor(64 * np.array(vectors[:3], np.float32).astype(float)).astype(int)
    assert {row.vec_id: row.deviation for row in got} == dict(enumerate(((3 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()))
