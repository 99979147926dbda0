"""Vector operators against brute force, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from staffcast.llm import vector_dedup, vector_search
from staffcast.llm.components import connected_components

ODD = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] + [1.0] * 15), (9003, [None] + [1.0] * 15)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 16))
    x[300:360] = x[0] + rng.normal(size=(60, 16)) * 0.05
    x[360:] = x[7]
    return x


def _table(spark, x):
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + ODD
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 120)}


def test_near_duplicate_vectors(spark, vectors):
    near = vector_dedup.unit(vectors) @ vector_dedup.unit(vectors).T >= 0.95
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(_table(spark, vectors)).collect()}
    assert len(found) == 404
    links = near.sum(1) - 1
    assert sum(found[i]["n_links"] for i in range(400)) >= 0.95 * links.sum()
    assert all(found[i]["n_links"] <= links[i] for i in range(400))
    assert found[399]["component_id"] == 7 and found[310]["component_id"] == 0
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in ODD)


def test_links_are_counted_in_full(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 150)
    rng = np.random.default_rng(8)
    x = np.repeat(rng.normal(size=(30, 16)), [400, *[20] * 29], axis=0)
    x += rng.normal(size=x.shape) * 0.17
    near = vector_dedup.unit(x) @ vector_dedup.unit(x).T >= 0.95
    found = {r["vec_id"]: r["n_links"] for r in vector_dedup.near_duplicate_vectors(_table(spark, x)).collect()}
    assert [found[i] for i in range(len(x))] == (near.sum(1) - 1).tolist()


def test_missing_links_widen_the_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "OVERLAP", 0.0)
    rng = np.random.default_rng(9)
    x = np.repeat(rng.normal(size=(1500, 8)), 2, axis=0)
    x[1::2] += rng.normal(size=(1500, 8)) * 0.2
    links = (vector_dedup.unit(x) @ vector_dedup.unit(x).T >= 0.95).sum() - len(x)
    found = vector_dedup.near_duplicate_vectors(_table(spark, x)).agg({"n_links": "sum"}).first()[0]
    assert 0.98 * links <= found <= links


def test_nearest_vectors(spark, vectors):
    table = _table(spark, vectors)
    found = {}
    for r in vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0"), k=5).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(found) == list(range(0, 400, 50))
    right = 0
    for q, got in found.items():
        apart = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        apart[q] = np.inf
        right += len(set(got) & set(np.lexsort((np.arange(400), apart))[:5].tolist()))
    assert right >= 0.9 * 5 * len(found)


def test_one_huge_vector_leaves_the_graph_as_it_is(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 100)
    x = np.random.default_rng(6).normal(size=(600, 8))
    x[5] = 1e7
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, vector array<double>")
    near = {r["vec_id"]: set(r["near"]) for r in vector_search.neighbour_graph(table).collect()}
    apart = ((x[:, None] - x) ** 2).sum(2)
    np.fill_diagonal(apart, np.inf)
    right = sum(len(near[i] & set(np.argsort(apart[i])[:10].tolist())) for i in range(600))
    assert right >= 0.97 * 10 * 600
