"""Tests for the DataFrame operators against brute-force results, with nulls, ties and key skew."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftree.operators import graph, joins, ordered
from rooftree.operators.calendar import fill_gaps
from rooftree.operators.changelog import get_current_rows, compute_changelog_entries
from rooftree.operators.clipping import compute_sigma_clipped_means
from rooftree.operators.increments import (
    diff_snapshots,
    keep_first_arrivals,
    filter_new_rows,
)
from rooftree.operators.intervals import count_events_in_intervals
from rooftree.operators.ranking import RowOrdering, deduplicate_by_key
from rooftree.operators.support import filter_by_min_support
from rooftree.operators.terms import find_contained_terms
from rooftree.workspace import materialize
from tests.support.brute_force import find_connected_components
from tests.support.builders import df_from_tuples
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def measurements():
    rng = Random(1)
    groups = ["hot"] * 10 + [None, *"abcdefghij"]
    rows = [(rng.choice(groups), float(rng.randrange(-200, 200))) for _ in range(2000)]
    return rows + [("hot", None), ("single", 3.0), ("blank", None)]


def values_by_group(rows):
    groups = defaultdict(list)
    for group, value in rows:
        groups[group] += [] if value is None else [value]
    return groups


def test_window_and_aggregate_deduplication_select_same_row():
    earlier = date(2024, 1, 1)
    later = date(2024, 1, 2)
    expected = [
        (1, later, "z"),
        (2, earlier, None),
        (3, earlier, "b"),
        (4, None, "Z"),
        (5, None, None),
    ]
    duplicates = [
        (1, earlier, "a"),
        (2, None, "a"),
        (3, earlier, None),
        (4, None, "a"),
        (5, None, None),
    ]
    df = df_from_tuples("id long, day date, name string", duplicates + expected)
    ordering = RowOrdering(latest=["day"], least=["name"])
    assert_same_rows(deduplicate_by_key(df, ["id"], ordering), expected)
    aggregated_df = df.groupBy("id").agg(ordering.best("day", "name").alias("best"))
    assert_same_rows(aggregated_df.select("id", "best.day", "best.name"), expected)


@pytest.mark.usefixtures("as_if_large")
def test_quantiles_are_exact_when_groups_span_tasks(measurements):
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}
    df = df_from_tuples("name string, value double", measurements)
    result_df = ordered.compute_exact_quantiles(
        df, ["name"], F.col("value"), probabilities
    )
    row_counts = Counter(group for group, _ in measurements)
    expected = []
    for group, values in values_by_group(measurements).items():
        quantiles = (
            np.quantile(values, list(probabilities.values())).tolist()
            if values
            else [None] * 5
        )
        expected.append((group, row_counts[group], len(values), *quantiles))
    assert_same_rows(result_df, expected)


@pytest.mark.usefixtures("as_if_large")
def test_tied_values_get_mean_rank(measurements):
    df = df_from_tuples("name string, value double", measurements).dropna(
        subset="value"
    )
    expected = [
        (group, value, sorted(values).index(value) + (values.count(value) + 1) / 2)
        for group, values in values_by_group(measurements).items()
        for value in set(values)
    ]
    assert_same_rows(ordered.compute_mean_ranks(df, ["name"], "value"), expected)


@pytest.mark.usefixtures("as_if_large")
def test_sigma_clipping_iterates_until_no_outliers_remain():
    rows = [("spread", value) for value in [0.0, 1.0] * 20 + [10.0, 100.0, 10_000.0]]
    rows += [("equal", 0.1)] * 30 + [("single", 5.0)]
    result_df = compute_sigma_clipped_means(
        df_from_tuples("name string, value double", rows), "name", "value", sigmas=3
    )
    expected = [
        ("spread", 43, 40, 3, 0.5),
        ("equal", 30, 30, 0, 0.1),
        ("single", 1, 1, 0, 5.0),
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.usefixtures("as_if_large")
def test_event_counts_use_inclusive_interval_bounds():
    rng = Random(2)
    starts = [(rng.choice("aab"), id, rng.randrange(90)) for id in range(60)]
    intervals = [
        (key, id, start, start + rng.randrange(6)) for key, id, start in starts
    ]
    events = [(rng.choice("aac"), id, rng.randrange(90)) for id in range(80)]
    expected = []
    for key, id, start, end in intervals:
        matches = sorted(
            (time, event_id)
            for k, event_id, time in events
            if k == key and start <= time <= end
        )
        expected.append(
            (key, id, start, len(matches), matches[0][1] if matches else None)
        )
    result_df = count_events_in_intervals(
        df_from_tuples("key string, id long, start long, end long", intervals),
        df_from_tuples("key string, id long, at long", events),
        ["key"],
    )
    assert_same_rows(result_df, expected)


def test_connected_components_of_chain_star_and_isolated_pairs():
    edges = [*pairwise(range(150)), *((-7, leaf) for leaf in range(200, 400))]
    edges += [(500, 501), (501, 500), (600, 600)]
    components = find_connected_components(edge for edge in edges if edge != (600, 600))
    result_df = graph.connected_components(
        df_from_tuples("source long, target long", edges)
    )
    assert_same_rows(
        result_df,
        [(node, min(members), len(members)) for node, members in components.items()],
    )


def test_hop_distances_use_shortest_path_and_exclude_unreachable_nodes():
    edges_df = df_from_tuples(
        "source long, target long", [*pairwise([*range(21), 0]), (50, 51)]
    )
    result_df = graph.compute_hop_distances(
        edges_df, df_from_tuples("node long", [(0,)])
    )
    assert_same_rows(result_df, [(node, min(node, 21 - node)) for node in range(21)])


@pytest.mark.parametrize(
    "stored", [[], [(1, 1)], [(1, 1), (2, None)], [(1, 1), (1, 2), (3, 3)]]
)
def test_filter_new_rows_in_null_safe_and_strict_modes(spark, stored):
    incoming = [(1, 1), (1, 2), (1, 2), (2, None), (3, 3), (3, None)]
    batch_df = df_from_tuples("id long, day long", incoming)
    target_df = df_from_tuples("id long, day long", stored)
    assert_same_rows(
        filter_new_rows(batch_df, target_df, ["id", "day"]),
        [row for row in incoming if row not in stored],
    )
    not_in_query = "SELECT * FROM {batch} WHERE id * 10 + day NOT IN (SELECT id * 10 + day FROM {target})"
    assert_same_rows(
        filter_new_rows(batch_df, target_df, ["id", "day"], strict=True),
        spark.sql(not_in_query, batch=batch_df, target=target_df),
    )


def test_keep_first_arrivals_preserves_duplicates_and_null_keys():
    earliest_rows = [(1, 5, "a"), (1, 5, "a"), (1, 5, "b"), (None, 6, "c")]
    df = df_from_tuples(
        "id long, day long, note string", earliest_rows + [(1, 6, "d"), (None, 7, "e")]
    )
    assert_same_rows(keep_first_arrivals(df, ["id"], "day"), earliest_rows)


def test_diff_snapshots_uses_null_safe_comparison():
    old_df = df_from_tuples(
        "id long, price long", [(1, 10), (2, None), (3, None), (4, 40)]
    )
    new_df = df_from_tuples(
        "id long, price long", [(1, 10), (2, None), (3, 30), (5, None)]
    )
    result_df = diff_snapshots(old_df, new_df, "id").select("id", "action")
    assert_same_rows(result_df, [(3, "update"), (4, "delete"), (5, "insert")])


def test_changelog_records_only_changes_to_top_ranked_rows():
    schema = "id long, price long"
    lowest_price_first = RowOrdering(least=["price"])
    changelog_df = df_from_tuples(
        f"{schema}, weight int", [(1, 10, 1), (2, 20, 1), (3, 30, 1)]
    )
    batch_df = df_from_tuples(schema, [(1, 10), (2, 25), (3, 29), (3, 28), (4, 40)])
    entries_df = compute_changelog_entries(
        changelog_df, batch_df, "id", lowest_price_first
    )
    assert_same_rows(entries_df, [(3, 30, -1), (3, 28, 1), (4, 40, 1)])
    current_df = get_current_rows(changelog_df.unionByName(entries_df), ["id", "price"])
    assert_same_rows(current_df, [(1, 10), (2, 20), (3, 28), (4, 40)])


@pytest.mark.usefixtures("as_if_large")
def test_min_support_counts_rows_and_drops_null_keys():
    df = df_from_tuples("key string", [("a",)] * 3 + [("b",)] * 2 + [(None,)] * 9)
    assert_same_rows(filter_by_min_support(df, "key", 3), [("a",)] * 3)


@pytest.mark.parametrize("n_more", [0, 5000])
def test_terms_match_as_literal_substrings_regardless_of_term_count(n_more):
    texts = [
        "a garden flat",
        "x" * 5000 + "roof terrace 😀",
        "100%.*",
        "two\nlines",
        "",
        None,
    ]
    terms = [
        "a",
        "den",
        "garden fl",
        "garden flap",
        "roof terrace",
        "😀",
        "%",
        ".*",
        "o\nl",
        "_",
    ]
    texts += ["garden  flat, garden 4217", "flat garden"]
    terms += ["garden  f", "t g", *(f"garden {number}" for number in range(n_more))]
    df = df_from_tuples("id long, text string", enumerate(texts))
    result_df = find_contained_terms(
        df, "id", "text", df_from_tuples("term string", zip(terms))
    )
    expected = [
        (id, t) for id, text in enumerate(texts) for t in terms if t in (text or "")
    ]
    assert_same_rows(result_df, expected)


def test_fills_series_gaps_with_zeros():
    counts_df = df_from_tuples("week int, n long", [(2, 5), (3, 6), (6, 7)])
    expected = [(0, 0), (1, 0), (2, 5), (3, 6), (4, 0), (5, 0), (6, 7)]
    assert_same_rows(fill_gaps(counts_df, "week", start=F.lit(0)), expected)


def test_fits_broadcast_uses_byte_size_not_row_count(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10KB"})
    assert joins.fits_broadcast(materialize(spark.range(100)))
    assert not joins.fits_broadcast(
        spark.range(3).select(F.repeat(F.lit("é"), 2000).alias("text"))
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not joins.fits_broadcast(spark.range(0))
