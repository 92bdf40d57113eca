"""Nearest neighbours compared with all pairs, on made-up vectors."""

import numpy as np
import pytest

from retailflow.operators import similarity


def _brute_force(vectors: dict[str, list[float]], k: int) -> dict[str, list[float]]:
    """Each row's ``k`` highest similarities to others."""
    rows = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items() if v and any(v)}
    found = {i: sorted((float(v @ w) for j, w in rows.items() if j != i), reverse=True)[:k] for i, v in rows.items()}
    return {i: found.get(i, []) for i in vectors}


def _vectors(kind: str) -> dict[str, list[float]]:
    rng = np.random.default_rng(5)
    rows = np.abs(rng.normal(size=(600, 6))) if kind == "spread" else 1 + 0.01 * rng.normal(size=(600, 6))
    if kind == "copies":
        rows[100:400] = rows[0]
    found = {f"{i:04d}": [float(np.float32(x)) for x in row] for i, row in enumerate(rows)}
    return found | {"zero": [0.0] * 6, "far": [-1.0] * 6, "none": None}


@pytest.mark.parametrize("kind", ["spread", "dense", "copies"])
def test_equals_all_pairs(spark, monkeypatch, kind):
    # Small blocks and few visitors at a time, so that every kind of split occurs.
    monkeypatch.setattr(similarity, "VISITORS", 250)
    vectors = _vectors(kind)
    table = similarity.most_similar(spark.createDataFrame(list(vectors.items()), "id string, features array<float>"), 10, block_rows=40)
    got = {r.id: r.similar for r in table.collect()}
    want = _brute_force(vectors, 10)
    assert set(got) == set(want)
    for i, near in got.items():
        assert [x.similarity for x in near] == pytest.approx(want[i], abs=1e-9)
        assert i not in {x.id for x in near} and len({x.id for x in near}) == len(near)
        assert [(-x.similarity, x.id) for x in near] == sorted((-x.similarity, x.id) for x in near)


@pytest.mark.parametrize("rows", [[], [("a", [0.0, 0.0])], [("a", [1.0, 0.0])], [("a", [1.0, 0.0]), ("b", [1.0, 1.0])]])
def test_few_rows(spark, rows):
    got = similarity.most_similar(spark.createDataFrame(rows, "id string, features array<float>")).collect()
    assert {r.id: [x.id for x in r.similar] for r in got} == {i: [j for j, _ in rows if j != i] for i, _ in rows}
