"""Tests for cover trees and top-k inner product search against a brute-force reference."""

import numpy as np
import pytest

from matchflow.llm import vector_search
from matchflow.llm.cover_trees import CoverTree, dual_tree_search
from matchflow.llm.vector_search import quantise_vectors, top_k_inner_products
from tests.builders import make_df
from tests.compare import assert_rows_equal


def brute_force_top_k(queries, candidates, k, exclude_own_id=True):
    rows = []
    for query_id, query in queries:
        scored = [
            (-np.dot(query, vector).item(), vec_id)
            for vec_id, vector in candidates
            if not (exclude_own_id and vec_id == query_id)
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return rows


def generate_clustered_vectors(rng, count, dim):
    return rng.integers(-500, 500, (30, dim))[
        rng.integers(30, size=count)
    ] + rng.integers(-9, 9, (count, dim))


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = CoverTree.build(
        generate_clustered_vectors(np.random.default_rng(17), 600, 5),
        np.arange(600),
        leaf_size=4,
    )
    assert sorted(tree.ids) == list(range(600))
    for first_point, point_count, first_child, child_count, radius in zip(*tree[2:]):
        distances = np.linalg.norm(
            tree.points[first_point : first_point + point_count]
            - tree.points[first_point],
            axis=1,
        )
        assert distances.max() == pytest.approx(radius)
        if child_count:
            children = slice(first_child, first_child + child_count)
            centres = tree.points[tree.first_point[children]]
            centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(child_count, 1)
            ]
            assert (
                tree.first_point[first_child] == first_point
                and tree.point_count[children].sum() == point_count
            )
            assert tree.radius[children].max() < centre_distances.min()


def test_search_on_clustered_data_is_exact_and_prunes_most_inner_products():
    points = generate_clustered_vectors(np.random.default_rng(18), 3000, 6)
    ids = np.arange(3000)
    rows = list(enumerate(points))
    actual = dual_tree_search(
        CoverTree.build(points[::30], ids[::30], 2),
        CoverTree.build(points, ids, 8),
        5,
        True,
    )
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[::30], rows, 5)
    ]
    assert (
        sorted(zip(*actual[:3])) == sorted(expected)
        and actual.products < 0.15 * 100 * 3000
    )


@pytest.mark.parametrize(
    ("number", "exclude_own_id"), [("long", True), ("double", False)]
)
def test_block_search_with_ties_and_many_duplicates_matches_brute_force(
    spark, number, exclude_own_id
):
    points = np.random.default_rng(19).integers(-2, 3, (600, 4))
    points[::3] = [2, 1, 0, 2]
    rows = list(enumerate(points.astype(number).tolist(), -50))
    vectors_df = make_df(
        spark, f"vec_id long, embedding array<{number}>, block int", rows
    )
    queries_df = vectors_df.filter("vec_id % 4 = 0")
    actual_df = top_k_inner_products(
        queries_df, vectors_df, 7, exclude_own_id, block_rows=100, leaf_size=3
    )
    assert_rows_equal(
        actual_df,
        brute_force_top_k(
            [row for row in rows if row[0] % 4 == 0], rows, 7, exclude_own_id
        ),
    )


def test_prunes_most_block_pairs_on_clustered_data(spark, monkeypatch):
    search_count = spark.sparkContext.accumulator(0)

    def dual_tree_search_spy(*args):
        search_count.add(1)
        return dual_tree_search(*args)

    monkeypatch.setattr(vector_search, "dual_tree_search", dual_tree_search_spy)
    points = generate_clustered_vectors(np.random.default_rng(20), 3000, 16)
    vectors_df = make_df(
        spark, "vec_id long, embedding array<long>", enumerate(points.tolist())
    )
    scores = points @ points.T - np.diag(np.full(3000, 2**40))
    top_ids = np.argsort(-scores, kind="stable")[:, :5].tolist()
    expected = [
        (query_id, rank, vec_id, scores[query_id, vec_id].item())
        for query_id in range(3000)
        for rank, vec_id in enumerate(top_ids[query_id], 1)
    ]
    assert_rows_equal(
        top_k_inner_products(vectors_df, vectors_df, block_rows=50), expected
    )
    assert 60 < search_count.value < 0.1 * 60 * 60


def test_scores_are_exact_within_int64_and_raise_on_overflow(spark):
    rows = [(0, [2**32, 1]), (1, [2**31 - 1, 3]), (2, [2**31 - 1, 2]), (3, [2**31, 0])]
    vectors_df = make_df(spark, "vec_id long, embedding array<long>", rows)
    actual_df = top_k_inner_products(
        vectors_df.filter("vec_id = 0"), vectors_df.filter("vec_id < 3"), k=1
    )
    assert_rows_equal(actual_df, [(0, 1, 1, 2**63 - 2**32 + 3)])
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        top_k_inner_products(vectors_df.filter("vec_id = 0"), vectors_df).collect()


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [1.0, float("-inf")]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = (
        [(0, [1.0, -0.001])] * 2 + [(1, [0.5])] * 2 + [(2, []), (3, [0.0, 1.0])]
    )
    vectors_df = quantise_vectors(
        make_df(spark, "vec_id long, embedding array<float>", invalid_rows + valid_rows)
    )
    expected = [
        (0, 1, 1, 256 * 128),
        (0, 2, 1, 256 * 128),
        (0, 3, 2, 0),
        (0, 4, 3, -256),
    ]
    assert_rows_equal(
        top_k_inner_products(
            vectors_df.filter("vec_id NOT BETWEEN 1 AND 3"), vectors_df
        ),
        expected,
    )
    assert_rows_equal(
        top_k_inner_products(
            vectors_df.filter("vec_id = 3"), vectors_df.filter("vec_id = 3")
        ),
        [],
    )
