"""Tests comparing each operator with a brute-force reference implementation in plain Python."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql.functions import col, desc

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.copies import (
    collapse_duplicates,
    expand_duplicates,
    deduplicate_if_skewed,
)
from tallyhouse.operators.dedup import first_row, min_struct, least_row
from tallyhouse.operators.joins import salted_left_join
from tallyhouse.operators.ordered import (
    exact_quantiles,
    with_running_totals,
    with_quantile_scores,
)
from tallyhouse.operators.pairs import find_frequent_pairs
from tallyhouse.operators.periods import (
    build_partial_sessions,
    merge_sessions,
    collapse_into_periods,
)
from tests.made_up import parse_ts
from tests.support import assert_same_rows, make_df, make_session


@pytest.fixture(scope="module")
def spread(spark):
    """Return a session with AQE partition coalescing disabled so small inputs still cross block boundaries."""
    return make_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.mark.parametrize("choose", [least_row, first_row])
def test_deduplication_keeps_one_whole_row_per_key_with_nulls_last(spark, choose):
    rows = [
        ("k", None, 0),
        ("k", "b", 1),
        ("k", "B", None),
        ("k", "B", 9),
        (None, None, 2),
        (None, None, None),
    ]
    deduplicated_df = choose(
        make_df(spark, "key string, a string, b int", rows), ["key"], ["a", "b"]
    )
    assert_same_rows(deduplicated_df, [("k", "B", 9), (None, None, 2)])


def test_min_struct_among_largest_follows_descending_sort_order(spark):
    descending = [math.nan, math.inf, 7.5, 0.0, -2.0, -math.inf, None]
    rows = [
        (start, f"{9 - n}{suffix}", descending[n])
        for start in range(7)
        for n in range(start, 7)
        for suffix in "ba"
    ]
    grouped = make_df(spark, "start int, name string, number double", rows).groupBy(
        "start"
    )
    result_df = grouped.agg(min_struct("name", among_largest="number")["name"])
    assert_same_rows(result_df, [(start, f"{9 - start}a") for start in range(7)])


@pytest.mark.parametrize("different_rows", [1, 2, 500], ids="{} different".format)
def test_salted_join_matches_left_join_regardless_of_empty_salt_buckets(
    spark, different_rows
):
    parents = [
        ("a", 1),
        ("a", 2),
        ("b", 3),
        ("b", 3),
        (None, 4),
        (None, 5),
        ("hot", 6),
        ("hot", 6),
    ]
    children = [("a", 1), ("a", 1), ("orphan", 2), (None, 3)]
    children += [
        (key, n % different_rows or None)
        for key in ("hot", "orphan", None)
        for n in range(500)
    ]
    parents = make_df(spark, "key string, p int", parents)
    children = make_df(spark, "key string, c int", children)
    assert_same_rows(
        salted_left_join(parents, children, "key", ["c"]),
        parents.join(children, "key", "left"),
    )


def test_collapse_join_expand_matches_plain_join(spark):
    left_df = make_df(
        spark,
        "key int",
        [(key,) for key in range(1, 27) for _ in range(key)] + [(None,)] * 2,
    )
    right_df = make_df(
        spark,
        "key int, name string",
        [(2, "a")] * 3 + [(2, None)] * 2 + [(25, "b")] * 4,
    )
    joined_df = collapse_duplicates(left_df, "m").join(
        collapse_duplicates(right_df, "n"), "key", "left"
    )
    assert_same_rows(
        expand_duplicates(joined_df, ["m", "n"], ["key"]),
        left_df.join(right_df, "key", "left"),
    )


@pytest.mark.parametrize(("copies", "kept"), [(2, 2), (5000, 1)])
def test_deduplicates_only_when_skewed(spark, copies, kept):
    assert (
        deduplicate_if_skewed(make_df(spark, "key int", [(1,)] * copies), "key").count()
        == kept
    )


def test_running_totals_continue_across_blocks(spread):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "z", None]),
            rng.randrange(5),
            n,
            rng.randint(-9, 9),
        )
        for n in range(600)
    ]
    expected, running_totals = [], Counter()
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        running_totals[row[0]] += row[3]
        expected.append((*row, running_totals[row[0]]))

    df = make_df(spread, "key string, rank int, id int, amount int", rows)
    assert_same_rows(
        with_running_totals(
            df, ["key"], [desc("rank"), "id"], {"total": col("amount")}
        ),
        expected,
    )


def test_exact_quantiles_use_nearest_rank(spread):
    rng = random.Random(2)
    groups = {
        "wide": [rng.randint(-500, 500) for _ in range(400)],
        "ties": [7] * 9 + [8],
        None: [3],
        "two": [1, 90],
    }
    quantiles = {
        "q1": Fraction(1, 4),
        "median": Fraction(1, 2),
        "p90": Fraction(9, 10),
        "top": Fraction(1),
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]

    def summarize(key, values):
        ranks = [math.ceil(quantile * len(values)) for quantile in quantiles.values()]
        return (
            key,
            len(values),
            sum(values) / len(values),
            *[sorted(values)[rank - 1] for rank in ranks],
        )

    result_df = exact_quantiles(
        make_df(spread, "key string, x long", rows),
        ["key"],
        "x",
        quantiles,
        block_width=16,
    )
    assert_same_rows(
        result_df, [summarize(key, values) for key, values in groups.items()]
    )


def test_quantile_scores_count_strictly_smaller_values(spread):
    values = [1] * 40 + list(range(2, 25)) + [10**9] * 4
    scored_df = with_quantile_scores(
        make_df(spread, "x long", [(x,) for x in values]), {"score": col("x")}, levels=5
    )
    assert_same_rows(
        scored_df,
        [
            (x, 1 + 5 * sum(other < x for other in values) // len(values))
            for x in values
        ],
    )


@pytest.mark.parametrize("tile_size", [3, 256])
def test_frequent_pairs_match_brute_force(spread, tile_size):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 2, 3, 3, 5, 25])))
        for _ in range(40)
    ]
    member_counts = Counter(member for basket in baskets for member in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    baskets_df = make_df(
        spread,
        "basket int, member int",
        [(n, m) for n, basket in enumerate(baskets) for m in basket],
    )
    expected = [
        (a, b, count, member_counts[a], member_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert_same_rows(find_frequent_pairs(baskets_df, tile_size), expected)


def test_frequent_pairs_avoid_pair_explosion_on_large_basket(spark):
    # The large basket has 20 billion pairs, too many to enumerate, and each member is also in a small basket.
    members_df = spark.range(200_000).toDF("member")
    baskets_df = members_df.selectExpr("-1L AS basket", "member").union(
        members_df.selectExpr("member DIV 2", "member")
    )
    pairs_df = find_frequent_pairs(baskets_df)
    assert pairs_df.groupBy(col("b") - col("a"), "shared").count().collect() == [
        (1, 2, 100_000)
    ]


def test_connected_components_converge_on_long_chains_and_hubs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *pairwise(range(1000, 1100)),
        *[(2500, n) for n in range(2000, 2200)],
        (3001, 3000),
    ]
    expected = [
        (node, node // 1000 * 1000)
        for node in {node for edge in edges for node in edge}
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a int, b int", edges + edges[:9])),
        expected,
    )


@pytest.mark.parametrize(
    "spacing", [timedelta(seconds=150), timedelta(hours=1)], ids=str
)
def test_periods_span_hour_and_day_boundaries(spread, spacing):
    rng = random.Random(6)
    rows, expected = [], []
    for key, values in {
        "restless": ["a", "b", None],
        "steady": ["a"] * 20 + [None],
        "blank": [None],
    }.items():
        steps = sorted(rng.sample(range(600), 90))
        history = [
            (parse_ts("2018-01-01") + step * spacing, rng.choice(values))
            for step in steps
        ]
        rows += [(key, *change) for change in history]
        starts = [
            next(run) for _, run in groupby(history, key=lambda change: change[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, n + 1, value, time, ends[n]) for n, (time, value) in enumerate(starts)
        ]

    df = make_df(spread, "key string, changed timestamp_ntz, value string", rows)
    assert_same_rows(collapse_into_periods(df, "key", "changed", "value"), expected)


def test_session_gap_threshold_is_inclusive(spread):
    rng = random.Random(7)
    gap = timedelta(minutes=30)
    sessions = defaultdict(list)
    for key in ("a", "b"):
        time, session_id = parse_ts("2018-01-01"), 0
        for step in rng.choices(
            [timedelta(0), timedelta(minutes=7), gap, gap + timedelta(microseconds=1)],
            k=200,
        ):
            time = time + step
            session_id = session_id + (step > gap)
            sessions[key, session_id].append(time)

    events_df = make_df(
        spread,
        "key string, t timestamp_ntz",
        [(key, t) for (key, _), ts in sessions.items() for t in ts],
    )
    result_df = merge_sessions(
        build_partial_sessions(events_df, "key", "t", gap), "key", gap
    )
    assert_same_rows(
        result_df, [(key, ts[0], ts[-1], len(ts)) for (key, _), ts in sessions.items()]
    )
