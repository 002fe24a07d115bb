"""Test that basket analyses bound task and intermediate table sizes and return exact results."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tallyhouse.operators import graphs, itemsets
from tallyhouse.operators.itemsets import Baskets
from tests.results import to_sorted_rows


def make_basket_items_df(spark, baskets):
    rows = [
        {"basket": n, "item": item}
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def brute_force_itemsets(baskets, min_count, sizes):
    subsets = (
        s
        for basket in baskets
        for k in sizes
        for s in combinations(sorted(set(basket)), k)
    )
    return sorted(
        (list(items), n) for items, n in Counter(subsets).items() if n >= min_count
    )


def shuffle_partition_counts(plan: str, column: str) -> set[int]:
    return set(
        map(int, re.findall(rf"Exchange hashpartitioning\({column}#.*?(\d+)\), ", plan))
    )


def test_larger_itemsets_are_not_materialised_per_basket(spark, writes):
    baskets = [range(6)] * 30
    itemsets_df = Baskets.of(
        make_basket_items_df(spark, baskets), min_count=20
    ).itemsets(4)
    assert to_sorted_rows(itemsets_df) == brute_force_itemsets(baskets, 20, (2, 3, 4))
    assert max(spark.read.parquet(write.path).count() for write in writes) <= 6 * 30


@pytest.mark.parametrize("min_count", [2, 3])
def test_itemsets_are_exact_with_skewed_baskets(spark, monkeypatch, min_count):
    monkeypatch.setattr(itemsets, "ROWS_PER_SALT", 15)
    monkeypatch.setattr(itemsets, "_LISTED_PAIRS_PER_TASK", 10)
    rng = random.Random(5)
    baskets = [rng.sample(range(12), rng.randint(1, 7)) for _ in range(50)]
    baskets += [[1, 2, 3] * 20, [*range(12)] * 3]
    itemsets_df = Baskets.of(
        make_basket_items_df(spark, baskets), min_count, small_basket=5
    ).itemsets(5)
    assert to_sorted_rows(itemsets_df) == brute_force_itemsets(
        baskets, min_count, (2, 3, 4, 5)
    )


def test_page_rank_partitions_scale_with_edge_count(as_if_large, monkeypatch, writes):
    monkeypatch.setattr(graphs, "_ARCS_PER_TASK", 4)
    ring_df = as_if_large.range(20).selectExpr(
        "string(id) a", "string((id + 1) % 20) b", "1 weight"
    )
    ranks_df = graphs.page_rank(ring_df, iterations=6)
    assert to_sorted_rows(ranks_df) == [
        (n, 2, pytest.approx(1 / 20)) for n in sorted(map(str, range(20)))
    ]
    assert max(shuffle_partition_counts(writes[-1].plan, "id")) == 40 / 4


def test_shuffle_partitions_scale_with_row_and_pair_counts(
    as_if_large, monkeypatch, writes, capsys
):
    monkeypatch.setattr(itemsets, "_ROWS_PER_TASK", 2)
    baskets = [range(8)] * 3
    pairs_df = Baskets.of(
        make_basket_items_df(as_if_large, baskets), min_count=3
    ).pairs()
    itemsets_df = pairs_df.selectExpr("array(a.item, b.item) AS items", "together")
    assert to_sorted_rows(itemsets_df) == brute_force_itemsets(baskets, 3, [2])
    assert "Aggregate" not in writes[0].plan
    grouping_plan = next(write.plan for write in writes if "members" in write.columns)
    assert (
        shuffle_partition_counts(grouping_plan, "item")
        == shuffle_partition_counts(grouping_plan, "basket")
        == {24 / 2}
    )
    pairs_df.explain()
    assert shuffle_partition_counts(capsys.readouterr().out, "[ab]") == {28 / 2}
