"""Tests for near-duplicate grouping against an exact all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.collisions import SimilarityConfig
from tallyhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyhouse.llm.queries import NEAR_DUPLICATE_SIMILARITY
from tallyhouse.llm.shingles import sketch_batches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["red", "green"])
    return " ".join(words)


def test_groups_match_all_pairs_reference_with_small_block_size(spark):
    rng = random.Random(0)
    # Near the similarity threshold, so many candidates fail and many edges bypass the anchors of their posting lists.
    variants = [apply_random_edits(generate_text(1, 100), rng, 2) for _ in range(60)]
    variants += [apply_random_edits(text, rng, 1) for text in variants]
    sliding_windows = [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    # Subsets of 17 and 16 out of 20 shingles: exactly at the threshold, and just below it.
    boundary_texts = [
        " ".join(generate_text(seed, 30).split()[:count])
        for seed, count in [(3, 24), (3, 21), (4, 24), (4, 20)]
    ]
    long_text = generate_text(5, 40_000)
    texts = [
        *variants,
        *sliding_windows,
        *boundary_texts,
        long_text,
        apply_random_edits(long_text, rng, 20),
        long_text.upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    df = make_documents(spark, texts)
    expected = run_reference_sql("minhash_near_dedup", df)
    assert 20 < sum(is_kept for *_, is_kept in expected) < len(texts) - 100
    assert_same_rows(
        find_near_duplicate_groups(df, NEAR_DUPLICATE_SIMILARITY, block_size=8),
        expected,
    )


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Spy on ``_open_tiles`` to record the number of postings that enter the second pass."""
    original_open_tiles = near_duplicates._open_tiles
    row_counts = []

    def spy_open_tiles(*args):
        tiles = original_open_tiles(*args)
        row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(near_duplicates, "_open_tiles", spy_open_tiles)
    return row_counts


def test_large_near_duplicate_group_skips_pairwise_tiles(spark, tile_rows):
    groups = find_near_duplicate_groups(
        make_documents(spark, [f"{generate_text(1)} serial{n}" for n in range(3000)])
    )
    assert_same_rows(groups.groupBy("component_id").count(), [(0, 3000)])
    assert tile_rows == [0]


def test_documents_just_below_threshold_are_not_compared_in_every_posting_list(
    spark, tile_rows
):
    df = make_documents(
        spark,
        [f"{generate_text(0, 104)} {generate_text(n, 10)}" for n in range(1, 601)],
    )
    assert (
        find_near_duplicate_groups(df, NEAR_DUPLICATE_SIMILARITY, block_size=20)
        .filter("kept")
        .count()
        == 600
    )
    # One posting list of 30 blocks produces 18,000 rows, and each document appears in over 20 lists.
    assert tile_rows[0] < 4 * 18_000


def test_keeps_one_row_per_group_with_duplicate_ids_and_conflicting_columns(spark):
    text = generate_text(1)
    other_text = generate_text(2)
    rows = [
        (7, text),
        (7, text),
        (8, f"{text} more"),
        (None, other_text),
        (9, other_text),
        (10, None),
        (11, None),
        (12, ""),
    ]
    df = make_df(
        spark,
        "doc_id long, text string",
        [*rows, (13, "one text"), (13, "another text")],
    )
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(df, "kept", "place", "text_hash")
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [7, 9, 10, 11, 12, 13]
    assert {row[2:] for row in deduplicated_rows} == {("theirs",) * 3}


def test_minhash_collisions_follow_binomial_distribution():
    word_lists = [generate_text(seed, 104).split() for seed in range(1000)]
    texts = [" ".join(words[:count]) for words in word_lists for count in (104, 89)]
    batch = pa.record_batch(
        {"doc_id": range(2000), "text_hash": range(2000), "text": texts}
    )
    (sketches,) = sketch_batches([batch], width=5, coordinates=96)
    signatures = np.array(sketches["signature"].to_pylist())
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(96 * 0.85, abs=0.4)
    assert collisions.var() == pytest.approx(96 * 0.85 * 0.15, rel=0.15)
    assert collisions.min() > NEAR_DUPLICATE_SIMILARITY.min_collisions


@pytest.mark.parametrize(
    "settings",
    [{"percent": 0}, {"coordinates": 300}, {"percent": 10, "coordinates": 8}],
)
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(**settings)
