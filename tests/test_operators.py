"""Tests comparing operators to brute-force results on random data with skew, ties and nulls."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import itemsets, ranks
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.frames import keep_last_per_key, keep_last_with_aggregates
from tallyhouse.operators.graphs import connected_components, page_rank
from tallyhouse.operators.itemsets import Baskets
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sessions import add_session_start
from tallyhouse.operators.similarity import find_near_duplicates
from tallyhouse.quality.products import similar_descriptions
from tests.results import assert_results_equal, query_reference, to_sorted_rows
from tests.shop import RUN_TIME


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def frame(as_if_large):
    def make_df(column_names: str, rows):
        columns = map(list, zip(*rows))
        return as_if_large.createDataFrame(
            pa.table(dict(zip(column_names.split(), columns)))
        )

    return make_df


@pytest.fixture
def skewed(rng, frame):
    """Return a DataFrame with a unique `n` and about half of its rows on one hot key."""
    keys = ["hot"] * 8 + [None, None, *"abcdef"]
    rows = [
        (rng.choice(keys), n, rng.choice([None, *range(-3, 12)])) for n in range(600)
    ]
    return frame("key n value", rows)


def test_both_deduplication_methods_keep_last_row_per_key(skewed):
    sorted_rows = sorted(
        to_sorted_rows(skewed), key=lambda row: (row[2] is not None, row[2], row[1])
    )
    expected = set({row[0]: row for row in sorted_rows}.values())
    assert (
        set(to_sorted_rows(keep_last_per_key(skewed, ["key"], ["value", "n"])))
        == expected
    )
    assert (
        set(to_sorted_rows(keep_last_with_aggregates(skewed, ["key"], ["value", "n"])))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, frame, how):
    lookup_df = frame(
        "key label", [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)]
    )
    assert_results_equal(
        salted_join(skewed, lookup_df, ["key"], how, 20),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "columns", [["key", "n"], ["key"]], ids=["distinct_rows", "equal_rows"]
)
def test_salted_join_distributes_hot_key_across_partitions(skewed, frame, columns):
    df = skewed.repartition(64, "n").select(columns)
    joined_df = salted_join(
        df, frame("key label", [("hot", 1)]), ["key"], rows_per_salt=5
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_quantiles_and_ranks_are_exact(skewed):
    df = skewed.dropna()
    values_by_key = defaultdict(list)
    for key, _, value in to_sorted_rows(df):
        values_by_key[key].append(value)
    positions = ranks.value_positions(df, ["key"], "value").groupBy("key")
    assert to_sorted_rows(
        positions.agg(ranks.lower_median("value"), ranks.quantile("value", 0.37))
    ) == [
        (
            key,
            np.quantile(group, 0.5, method="lower"),
            pytest.approx(np.quantile(group, 0.37)),
        )
        for key, group in sorted(values_by_key.items())
    ]
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    assert_results_equal(
        ranks.rank_descending(df, ["key"], "value", "r"), df.withColumn("r", rank)
    )


def test_asof_join_selects_latest_state_at_or_before_each_row(rng, skewed, frame):
    states = [
        (
            rng.choice(["hot", "hot", "a", None]),
            rng.choice([None, 0, 3, 4, 9]),
            state_id,
        )
        for state_id in range(200)
    ]

    def get_state_id_as_of(key, at):
        candidates = [
            s[1:] for s in states if None not in (*s, at) and s[0] == key and s[1] <= at
        ]
        return max(candidates)[1] if candidates else None

    changes_df = frame("key since id", states)
    joined_df = asof_join(
        skewed,
        changes_df,
        ["key"],
        at="value",
        since="since",
        name="state",
        tie_break=["id"],
    )
    expected = [
        (key, n, at, get_state_id_as_of(key, at))
        for key, n, at in to_sorted_rows(skewed)
    ]
    assert to_sorted_rows(joined_df.select("key", "n", "value", "state.id")) == expected


def test_sessions_split_when_gap_exceeds_timeout(rng, frame):
    expected = []
    for key in "ab":
        gaps = [61, *(rng.choice([0, 1, 35, 59, 60, 60, 61, 130]) for _ in range(300))]
        for gap, offset in zip(gaps, accumulate(gaps)):
            event_time = RUN_TIME + timedelta(seconds=offset)
            expected.append(
                (key, event_time, event_time if gap > 60 else expected[-1][2])
            )
    events_df = frame("key at", [row[:2] for row in expected])
    assert (
        to_sorted_rows(add_session_start(events_df, ["key"], "at", 60, "start"))
        == expected
    )


def test_connected_components_handle_long_chains_and_hubs(rng, frame):
    nodes = rng.sample(range(200), 200)
    chain = nodes[:60]
    hub = nodes[60:198]
    pair = nodes[198:]
    edges = [
        *zip(chain, chain[1:]),
        *((hub[0], node) for node in hub),
        pair,
        pair[::-1],
    ]
    expected = [
        (node, min(component))
        for component in (chain, hub, pair)
        for node in sorted(component)[1:]
    ]
    assert to_sorted_rows(connected_components(frame("a b", edges))) == sorted(expected)


def test_page_rank_matches_power_iteration(rng, frame):
    pairs = [
        (a, b) for a, b in combinations(range(15), 2) if a == 0 or rng.random() < 0.2
    ]
    edges = [(a, b, rng.randint(1, 9)) for a, b in pairs]
    weights = np.zeros((15, 15))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(15, 1 / 15)
    for _ in range(7):
        scores = 0.15 / 15 + 0.85 * (weights / weights.sum(axis=0)) @ scores
    expected = zip(range(15), (weights > 0).sum(axis=0), map(pytest.approx, scores))
    assert to_sorted_rows(page_rank(frame("a b weight", edges), iterations=7)) == list(
        expected
    )


@pytest.mark.parametrize("small_basket", [1, 6])
def test_itemsets_are_exact_when_large_baskets_are_deferred(rng, frame, small_basket):
    sizes = [25, 22, 18, 15, 12, 12, 9, *(rng.randint(1, 5) for _ in range(80))]
    baskets = [sorted({0, *rng.sample(range(30), size)}) for size in sizes]
    counts = Counter(
        s for basket in baskets for k in (2, 3, 4) for s in combinations(basket, k)
    )
    df = frame(
        "basket item",
        [(n, item) for n, b in enumerate(baskets) for item in [*b, b[-1]]],
    )
    itemsets_df = Baskets.of(df, min_count=4, small_basket=small_basket).itemsets(4)
    assert to_sorted_rows(itemsets_df) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 4
    )


def test_itemsets_are_exact_with_split_baskets_and_hot_items(rng, frame, monkeypatch):
    monkeypatch.setattr(itemsets, "_ITEMS_PER_TASK", 6)
    monkeypatch.setattr(itemsets, "ROWS_PER_SALT", 14)
    sizes = [25, 22, 20, 18, 18, 15, 12, 12, 9, *(rng.randint(1, 5) for _ in range(80))]
    baskets = [sorted({0, *rng.sample(range(30), size)}) for size in sizes]
    counts = Counter(
        s for basket in baskets for k in (2, 3) for s in combinations(basket, k)
    )
    df = frame(
        "basket item",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    itemsets_df = Baskets.of(df, min_count=4, small_basket=4).itemsets(3)
    assert to_sorted_rows(itemsets_df) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 4
    )


def brute_force_edit_pairs(texts: set[str]) -> list[tuple]:
    """Compare all pairs of texts and return those within Levenshtein distance 2.

    DuckDB measures the distance in bytes, so each character is first mapped to a single byte.
    """
    ascii_map = {
        ord(char): chr(code) for code, char in enumerate(set("".join(texts)), 1)
    }
    assert len(ascii_map) < 128
    table = pa.table(
        {"text": list(texts), "narrow": [text.translate(ascii_map) for text in texts]}
    )
    query = """SELECT a.text, b.text AS other, levenshtein(a.narrow, b.narrow) AS distance
               FROM t a JOIN t b ON a.text < b.text
               WHERE if(abs(length(a.text) - length(b.text)) > 2, false, distance <= 2)"""
    return to_sorted_rows(pa.table(duckdb.from_arrow(table).query("t", query)))


def test_near_duplicates_are_exact_in_oversized_buckets(rng, frame):
    def add_typo(text: str) -> str:
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", "A", "ñ", "🙂"])
            + text[pos + rng.randint(0, 1) :]
        )

    texts = {f"PAPER LANTERN NO {rng.randrange(10_000)}" for _ in range(150)} | {
        "",
        "A",
        "BA",
    }
    for text in ["AAAAAAAAAA", "ABABABABABAB", "RED ENAMEL MUG", "LONG STORY " * 20]:
        for _ in range(12):
            texts |= {
                text,
                add_typo(text),
                add_typo(add_typo(text)),
                add_typo(add_typo(add_typo(text))),
            }
    pairs_df = find_near_duplicates(
        frame("text", [(text,) for text in texts]), crowded_bucket=16
    )
    assert to_sorted_rows(pairs_df) == brute_force_edit_pairs(texts)


@pytest.mark.parametrize("data", ["small_dir", "empty_dir"])
def test_similar_descriptions_returns_all_pairs_within_two_edits(request, spark, data):
    data_dir = request.getfixturevalue(data)
    query = "SELECT description, list(stock_code) FROM t WHERE length(description) >= 10 GROUP BY 1"
    codes = dict(
        to_sorted_rows(query_reference("silver_transactions", data_dir, query))
    )
    assert to_sorted_rows(similar_descriptions(spark, data_dir)) == [
        (a, b, distance, bool(set(codes[a]) & set(codes[b])))
        for a, b, distance in (brute_force_edit_pairs(set(codes)) if codes else [])
    ]
