"""Near copies among vectors against a comparison of all pairs; all vectors are made up."""

import numpy as np
import pytest

from recprep.llm import embedding_copies
from recprep.llm.embedding_copies import near_copies

SCHEMA = "vec_id long, embedding array<float>, label int, links string, part int"


def brute_force(vectors, labels, least):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(units))
    for _ in range(len(units)):
        lower = np.array([min(group[i], group[linked[i]].min(initial=len(units))) for i in range(len(units))])
        if (lower == group).all():
            break
        group = lower
    return linked.sum(axis=1), group


def clustered(rows, size, seed=3):
    """Unrelated vectors, and groups whose members lie around a common centre."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(rows, size))
    for start in range(0, rows // 2, 20):
        vectors[start:start + 20] = vectors[start] + rng.normal(size=(20, size)) * rng.uniform(0.1, 0.4)
    vectors[40:60] = vectors[40]
    return vectors.astype(np.float32), rng.integers(0, 3, rows) * (rng.random(rows) < 0.3)


def frame(spark, vectors, labels):
    rows = [(i, v.tolist(), int(c), "x", 1) for i, (v, c) in enumerate(zip(vectors, labels, strict=True))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_finds_nearly_all_links_and_no_others(spark):
    vectors, labels = clustered(3000, 32)
    degree, _ = brute_force(vectors.astype(float), labels, 0.93)
    found = {r["vec_id"]: r for r in near_copies(frame(spark, vectors, labels)).collect()}
    links = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (links <= degree).all()
    assert links.sum() >= 0.97 * degree.sum() > 0


@pytest.mark.parametrize("tile", [16_384, 20])
def test_equals_a_comparison_of_all_pairs_when_few_pivots_are_shared_by_all(spark, monkeypatch, tile):
    # With as many pivots as describe a vector, every pair is compared.
    monkeypatch.setattr(embedding_copies, "pivot_count", lambda n: 6)
    monkeypatch.setattr(embedding_copies, "TILE", tile)
    vectors, labels = clustered(400, 8)
    degree, group = brute_force(vectors.astype(float), labels, 0.93)
    found = {r["vec_id"]: r for r in near_copies(frame(spark, vectors, labels)).collect()}
    assert [found[i]["n_links"] for i in range(400)] == degree.tolist()
    assert [found[i]["component_id"] for i in range(400)] == group.tolist()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, 1, "x", 1) for i, v in enumerate(odd * 2) if v != [1.0, 2.0, 3.0] or i < 7]
    rows += [(90, [1.0, 2.0], None, "x", 1), (91, [1.0, 2.0], None, "x", 1), (None, [1.0, 2.0], 1, "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = near_copies(df).collect()
    assert len(found) == len(rows)
    assert all(r["n_links"] == 0 and r["kept"] and r["component_id"] == r["vec_id"] for r in found)
    pair = spark.createDataFrame([(7, [1e38, 1e38], 1, "x", 1), (7, [1e38, 1e38], 1, "x", 1), (8, [1e-30, 1e-30], 1, "x", 1)], SCHEMA)
    assert [tuple(r) for r in near_copies(pair).orderBy("vec_id").collect()] == [(7, 2, 7, True)] * 2 + [(8, 2, 7, False)]
    assert near_copies(df.limit(0)).count() == 0
