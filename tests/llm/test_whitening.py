"""Whitening against numpy's own eigendecomposition."""

import numpy as np
import pytest

from slotplan.llm import whitening


def plain(table, components):
    centred = table - table.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(table))
    return values[::-1][:components], vectors[:, ::-1][:, :components], centred


@pytest.mark.parametrize("size, rows", [(1, 5), (3, 2), (12, 300), (40, 25)])
def test_updates_match_the_whole_decomposition(size, rows):
    random = np.random.default_rng(size)
    table = np.floor(random.normal(size=(rows, size)) * 20) + 1_000_000
    table[rows // 2:rows // 2 + 3] = table[0]  # repeated vectors
    one, other = whitening.Spectrum(size), whitening.Spectrum(size)
    for at, row in enumerate(table):
        (one if at % 3 else other).add(row)
    one.merge(other.n, other.total, other.values, other.vectors)
    centred = table - table.mean(axis=0)
    scatter = centred.T @ centred
    scale = max(np.abs(scatter).max(), 1)
    assert one.n == rows and np.allclose(one.total, table.sum(axis=0))
    assert np.abs(one.vectors @ np.diag(one.values) @ one.vectors.T - scatter).max() < 1e-9 * scale
    assert np.abs(one.vectors.T @ one.vectors - np.eye(size)).max() < 1e-9


def test_whitened_rows(spark):
    random = np.random.default_rng(5)
    table = random.normal(size=(500, 8)) @ random.normal(size=(8, 8))
    frame = spark.createDataFrame([(i, row.tolist(), "kept") for i, row in enumerate(table)],
                                  "vec_id long, v array<double>, whitened string").repartition(40)
    model = whitening.fit_whitening(frame, "v", components=5)
    values, vectors, centred = plain(table, 5)
    assert np.allclose(model.variances, values, rtol=1e-10) and model.identity_error < 1e-9
    assert np.allclose(model.explained, values / (centred ** 2).sum() * len(table))
    rows = whitening.whiten(frame, "v", model)
    assert rows.columns == ["vec_id", "v", "whitened"]
    got = np.array([row.whitened for row in rows.orderBy("vec_id").collect()])
    want = centred @ vectors / np.sqrt(values)
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-8


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, None]), (3, None), (4, []), (5, [1.0, float("nan")]), (6, [float("inf"), 1.0]),
            (7, [1.0]), (8, [3.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, v array<double>")
    usable = whitening.usable(frame, "v")
    assert sorted(row.vec_id for row in usable.collect()) == [1, 8]
    model = whitening.fit_whitening(usable, "v")
    assert model.components.shape == (2, 1) and model.explained.tolist() == [1.0]
    assert whitening.fit_whitening(usable.where("vec_id = 1"), "v").components.shape == (2, 0)
    assert whitening.fit_whitening(whitening.usable(frame.limit(0), "v"), "v") is None


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_registered_columns(spark, request, folder):
    folder = request.getfixturevalue(folder)
    vectors = {row.vec_id: row.embedding for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    vectors = {i: np.array([int(np.floor(64 * float(c))) + 1_000_000 for c in own]) for i, own in vectors.items()
               if own is not None and all(c is not None and np.isfinite(c) for c in own)}
    fit = np.unique(np.stack(list(vectors.values())), axis=0)
    values, axes, _ = plain(fit, 16)
    sign = {}
    rows = whitening.whitened_embeddings(spark, folder).collect()
    assert len(rows) == 16 * len(vectors)
    for row in rows:
        own = (vectors[row.vec_id] - fit.mean(axis=0)) @ axes[:, row.component - 1] / np.sqrt(values[row.component - 1])
        assert row.n == len(fit) and row.deviation == ((len(fit) * vectors[row.vec_id] - fit.sum(axis=0)) ** 2).sum()
        if abs(own) > 0.01:
            assert sign.setdefault(row.component, np.sign(own * row.whitened)) == np.sign(own * row.whitened)
        assert abs(abs(own) - abs(row.whitened)) < 1e-6
        assert abs(row.explained - values[row.component - 1] / (fit.var(axis=0).sum())) < 1e-9 and row.identity_error < 1e-8
