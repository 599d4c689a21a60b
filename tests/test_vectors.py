"""Tests for text embeddings, nearest neighbours and theme clustering."""

import sys

import numpy as np
import pyarrow as pa
import pytest

from estatelake.functions.text import separate_characters, tokenize
from estatelake.models.themes import assign_themes, fit_themes
from tests import brute_force
from tests.support import (
    make_df,
    group_by_key,
    table_rows,
    collect_sorted_tuples,
)

WORD_VECTORS = [("дом", [2.0, 0.0]), ("парк", [0.0, 1.0]), ("<pad>", [0.0, 0.0])]
VECTORS_SCHEMA = "row_id long, vector array<double>"


def compute_board_embeddings(data_dir):
    vectors = {
        row["word"]: np.array(row["vector"])
        for row in table_rows(data_dir, "word_vectors")
    }
    return brute_force.compute_unit_embeddings(
        brute_force.board_tokens(data_dir), vectors
    )


def compute_recall(results, unit_vectors, k):
    """Validate neighbour counts and cosine distances, then return recall@k."""
    matrix = np.array(list(unit_vectors.values()))
    hits = []
    neighbours = group_by_key(results, lambda row: row[0])
    assert neighbours.keys() == unit_vectors.keys()
    for row_id, rows in neighbours.items():
        _, ranks, neighbour_ids, distances = zip(*rows)
        exact_distances = [
            1 - unit_vectors[row_id] @ unit_vectors[other_id]
            for other_id in neighbour_ids
        ]
        assert (
            list(ranks) == list(range(1, k + 1))
            and len({row_id, *neighbour_ids}) == k + 1
        )
        assert (
            list(distances)
            == sorted(distances)
            == pytest.approx(exact_distances, abs=1e-7)
        )
        hits += [
            d <= np.partition(1 - matrix @ unit_vectors[row_id], k)[k] + 1e-6
            for d in exact_distances
        ]
    return np.mean(hits)


def test_character_level_tokenization(spark):
    characters_df = make_df(spark, "text string", [("Да\nи",)]).withColumn(
        "text", separate_characters("text")
    )
    assert collect_sorted_tuples(characters_df, tokenize("text")) == [
        (["д", "а", "и"],)
    ]


def test_theme_count_is_capped_by_distinct_unit_vectors(spark):
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, enumerate([[1, 0], [3, 0], [0, 1], [0, 0], None])
    )
    centroids_df = fit_themes(vectors_df)

    assert centroids_df.count() == 2
    assert collect_sorted_tuples(
        assign_themes(vectors_df, centroids_df).drop("theme")
    ) == [(0, 0), (1, 0), (2, 0)]
