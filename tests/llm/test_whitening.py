from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from chunkwell.llm.kernels.spectra import Spectrum, deflate, rank_one_update
from chunkwell.llm.queries import whitened_components
from chunkwell.llm.whitening import (
    fit_whitening,
    identity_error,
    incremental_spectrum,
    rayleigh_ritz,
    whiten,
)
from tests.comparing import collect_rows, collect_sorted_tuples
from tests.llm.corpus import INVALID_VECTORS, make_embeddings_df


def make_correlated_rows(count, dimension, seed=0):
    """Generate correlated rows with mean 1e6 and standard deviations decaying from 10 to 0.1 along the principal axes."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(dimension, dimension))).Q
    return (
        rng.normal(size=(count, dimension))
        * np.geomspace(10, 0.1, dimension)
        @ rotation
        + 1e6
    )


def scatter_matrix(rows):
    shifted = rows - rows[0]
    centered = shifted - shifted.mean(axis=0)
    return centered.T @ centered


def assert_eigendecomposition(eigenvalues, eigenvectors, matrix, tolerance=1e-13):
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.abs(
        eigenvalues - np.linalg.eigvalsh(matrix)
    ).max() <= tolerance * scale * len(eigenvalues)
    assert np.abs(
        eigenvectors * eigenvalues @ eigenvectors.T - matrix
    ).max() <= tolerance * scale * len(eigenvalues)
    assert np.abs(
        eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))
    ).max() <= tolerance * len(eigenvalues)


EDGE_CASE_NUMBERS = st.sampled_from(
    [0, 1e-30, 1e-16, 3e-15, 1e-8, 0.5, 1, 1 + 2e-16, 1 + 1e-14, 1 + 1e-9, 7, 1e9]
)


@settings(deadline=None, database=None, max_examples=300, derandomize=True)
@given(
    arrays(float, (2, 7), elements=EDGE_CASE_NUMBERS), st.sampled_from([1e-60, 1, 1e60])
)
def test_rank_one_update_matches_full_decomposition_with_ties_and_tiny_values(
    samples, scale
):
    eigenvalues = np.sort(samples[0]) * scale**2
    update_vector = samples[1] * [1, -1, 1, 1, -1, 1, -1] * scale
    assert_eigendecomposition(
        *rank_one_update(eigenvalues, np.eye(7), update_vector),
        np.diag(eigenvalues) + np.outer(update_vector, update_vector),
    )


def test_uncoupled_and_repeated_eigenvalues_are_deflated():
    coupling = np.array([0.3, 0.4, 0.0, 0.5])
    eigenvectors = np.eye(4)
    assert deflate(np.array([0.1, 0.1, 0.5, 1.0]), coupling, eigenvectors).tolist() == [
        1,
        3,
    ]
    assert np.allclose(coupling, [0, 0.5, 0, 0.5]) and np.allclose(
        eigenvectors @ coupling, [0.3, 0.4, 0, 0.5]
    )


@pytest.mark.parametrize("batch", [1, 5, 300])
def test_spectrum_is_independent_of_batch_size_and_merge_order(batch):
    rows = make_correlated_rows(300, 12)
    rows[::3] = rows[0]
    incremental = Spectrum.empty(rows[0])
    for start in range(0, 300, batch):
        incremental = incremental.with_rows(rows[start : start + batch])
    left, right = (
        Spectrum.empty(partition[0]).with_rows(partition)
        for partition in np.split(rows, [min(batch, 200)])
    )
    for spectrum in (incremental, left.merged(right), right.merged(left)):
        assert (
            spectrum.count == 300
            and np.abs(spectrum.mean - rows.mean(axis=0)).max() < 1e-8
        )
        assert_eigendecomposition(
            spectrum.values, spectrum.vectors, scatter_matrix(rows), tolerance=1e-10
        )


@pytest.mark.parametrize("batch", [1, 16, 50, 1_000])
def test_rank_one_update_count_is_bounded_for_any_batch_size(monkeypatch, batch):
    update_spy = Mock(wraps=rank_one_update)
    monkeypatch.setattr("chunkwell.llm.kernels.spectra.rank_one_update", update_spy)
    rows = make_correlated_rows(1_000, 20)
    rows[::3] = rows[0]
    spectrum = Spectrum.empty(rows[0]).with_batches(
        np.split(rows, range(batch, 1_000, batch))
    )
    assert spectrum.count == 1_000 and 20 <= update_spy.call_count <= 3 * 20
    assert_eigendecomposition(
        spectrum.values, spectrum.vectors, scatter_matrix(rows), tolerance=1e-10
    )


def test_fit_matches_brute_force_with_many_batches_per_partition(cramped):
    rows = make_correlated_rows(300, 12)
    whitening = fit_whitening(make_embeddings_df(cramped, rows).coalesce(2), 4)
    assert whitening.count == 300
    assert np.allclose(
        whitening.variances,
        np.linalg.eigvalsh(scatter_matrix(rows) / 300)[:-5:-1],
        rtol=1e-9,
    )


def test_tree_aggregation_merges_partitions_with_different_means(spark, monkeypatch):
    monkeypatch.setattr("chunkwell.llm.vectors.FAN_IN", 3)
    rows = make_correlated_rows(600, 10) + np.arange(600)[:, None] // 50
    spectrum = incremental_spectrum(
        make_embeddings_df(spark, rows).repartitionByRange(11, "vec_id")
    )
    assert_eigendecomposition(
        spectrum.values, spectrum.vectors, scatter_matrix(rows), tolerance=1e-10
    )


def test_rayleigh_ritz_recovers_eigenvectors_from_mixed_basis(spark):
    rows = make_correlated_rows(500, 10)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix(rows) / 500)
    mixed_basis = eigenvectors[:, -4:] @ np.random.default_rng(1).normal(size=(4, 4))
    variances, axes = rayleigh_ritz(
        make_embeddings_df(spark, rows), rows.mean(axis=0), mixed_basis
    )
    assert np.allclose(variances, eigenvalues[:-5:-1], rtol=1e-10)
    assert np.allclose(np.abs(axes.T @ eigenvectors[:, :-5:-1]), np.eye(4), atol=1e-9)


def test_whitening_matches_brute_force_with_many_duplicates(spark):
    rows = make_correlated_rows(900, 30)
    rows[::3] = rows[0]
    df = make_embeddings_df(spark, rows)
    whitening = fit_whitening(df, 6)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix(rows) / 900)
    expected = (
        (rows - rows.mean(axis=0))
        @ eigenvectors[:, :-7:-1]
        / np.sqrt(eigenvalues[:-7:-1])
    )
    whitened_df = whiten(df, whitening)
    actual = np.array(
        [
            vector
            for _, vector in collect_sorted_tuples(whitened_df, "vec_id", "whitened")
        ]
    )
    assert (
        np.abs(actual * np.sign((actual * expected).sum(axis=0)) - expected).max()
        < 1e-8
    )
    assert np.allclose(
        whitening.explained(), eigenvalues[:-7:-1] / eigenvalues.sum(), rtol=1e-9
    )
    assert whitened_df.columns == df.columns and identity_error(whitened_df) < 1e-12
    assert (whitening.axes.max(axis=0) > -whitening.axes.min(axis=0)).all()


def test_identity_error_is_computed_from_input_rows(spark):
    df = make_embeddings_df(spark, [[3.0, 1.0], [-1.0, 1.0]]).withColumn(
        "whitened", F.col("embedding")
    )
    assert identity_error(df) == 3


def test_invalid_rows_and_zero_variance_components_are_excluded(cramped):
    collinear_vectors = [[0.0, 0.0], [6.0, 8.0], [0.0, 0.0], [6.0, 8.0]]
    ids = [1, 2, 3, 4, 2, None, 9, *range(10, 15)]
    df = make_embeddings_df(
        cramped,
        [*collinear_vectors, [6.0, 8.0], [50.0, 1.0], [1.0] * 3, *INVALID_VECTORS],
        ids=ids,
    )
    whitening = fit_whitening(df)
    assert (
        whitening.count == 4
        and np.allclose(whitening.axes, [[0.6], [0.8]])
        and np.allclose(whitening.variances, 25)
    )
    actual = collect_sorted_tuples(whiten(df, whitening), "vec_id", "whitened")
    assert [(vec_id, round(value, 12)) for vec_id, (value,) in actual] == [
        (1, -1),
        (2, 1),
        (3, -1),
        (4, 1),
    ]


@pytest.mark.parametrize(
    "vectors", [[], [[1.0, 2.0]], [[0.1, 0.7]] * 9], ids=["none", "one", "equal"]
)
def test_zero_variance_input_has_no_components(spark, vectors):
    df = make_embeddings_df(spark, vectors)
    assert [row["whitened"] for row in collect_rows(whiten(df, fit_whitening(df)))] == [
        []
    ] * len(vectors)


def test_tied_variances_are_whitened_and_deviation_is_null_on_int64_overflow(spark):
    axis_aligned_vectors = [
        [0, 0],
        [2**31, 0],
        [-(2**31), 0],
        [0, 2**31],
        [0, -(2**31)],
    ]
    integer_df = make_embeddings_df(spark, axis_aligned_vectors).withColumn(
        "embedding", F.col("embedding").cast("array<long>")
    )
    actual = collect_rows(whitened_components(integer_df))
    assert len(actual) == 10 and all(
        row["deviation"] == (None if row["vec_id"] else 0) for row in actual
    )
    assert all(
        abs(row["explained"] - 0.5) < 1e-12 and row["identity_error"] < 1e-12
        for row in actual
    )
