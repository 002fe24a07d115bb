"""Exact frequent itemset mining without enumerating the subsets of large baskets.

Pairs are found by prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins
in Data Cleaning", 2006). Each item holds out fewer than `min_count` of its largest baskets. Two
items that share `min_count` baskets must still share one that neither holds out, so candidate
pairs are generated from the remaining baskets and then verified against the held-out ones. Larger
itemsets extend smaller frequent ones: each itemset keeps one list per basket of its frequent
extensions, and only those lists generate the next level's candidates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.frames import (
    repartition_by_key,
    ensure_parallelism,
    union_all,
)
from tallyhouse.operators.joins import (
    ROWS_PER_SALT,
    find_hot_keys,
    assign_salt,
    salted_join,
    hot_key_sample_fraction,
)
from tallyhouse.storage.scratch import COMPACT_CODEC, materialise

# Up to this basket size, enumerating pairs is cheaper than looking them up.
MAX_SMALL_BASKET_SIZE = 64
# An item holds out the full `min_count - 1` baskets only if the last exceeds the small-basket size
# by this factor. With one fewer, candidates must co-occur twice, avoiding lookups for chance pairs.
_HUGE_BASKET_FACTOR = 16
# A basket that generates candidates for more items than this is split across tasks.
_ITEMS_PER_TASK = 256
_ROWS_PER_TASK = 750_000
_PAIRS_PER_TASK = 1_000_000
# A pair uses far less memory in a list than during aggregation.
_LISTED_PAIRS_PER_TASK = 32_000_000


@dataclass(frozen=True)
class _PartnerLists:
    """Itemset prefixes (the `stem` columns) with `partners`: larger ids from the same basket.

    `is_popular` marks rows where even the prefix's rarest item is a hot key. `pair_count` is an
    upper bound on the total number of partners.
    """

    rows: DataFrame
    stem: Sequence[str]
    pair_count: float

    def counts(self, *kept: str) -> DataFrame:
        """Count co-occurrences (`together`) of each prefix and partner `b`.

        Most combinations occur once, so map-side aggregation would only waste memory. They are
        shuffled by prefix as lists and counted afterwards. Combinations of hot items do repeat,
        so those are aggregated map-side.
        """
        non_hot = self.rows.filter(~F.col("is_popular"))
        hot = self.rows.filter("is_popular")
        return union_all(
            df.select(*self.stem, F.explode("partners").alias("b"), *kept)
            .groupBy(*self.stem, "b", *kept)
            .agg(F.count("*").alias("together"))
            for df in (
                repartition_by_key(
                    non_hot, self.pair_count / _PAIRS_PER_TASK, *self.stem
                ),
                hot,
            )
        )

    def among(self, choices: DataFrame) -> DataFrame:
        """Prune each partner list to its prefix's extensions in the materialised `choices`."""
        # Only lists with at least two partners are joined.
        parts = self.pair_count / 2 / _PAIRS_PER_TASK
        lists = self.rows.filter(F.size("partners") > 1)
        frequent_partners = F.array_intersect("choices", "partners").alias("partners")
        joined = salted_join(lists, choices, self.stem, parts=parts)
        return joined.select(*self.stem, "is_popular", frequent_partners)

    @classmethod
    def grown(cls, lists: DataFrame, prefix_cols: Sequence[str]) -> "_PartnerLists":
        """Extend each prefix by each of its sorted partners, keeping only the later partners."""
        size = F.size("partners")
        next_col = f"a_{len(prefix_cols)}"
        extendable = materialise(lists.filter(size > 1))
        pair_count = _count_basket_pairs(extendable.select(size))
        exploded = _repartition_for_pairing(extendable, "partners", pair_count).select(
            "*", F.posexplode(F.slice("partners", 1, size - 1)).alias("at", next_col)
        )
        rows = exploded.withColumn(
            "partners", F.slice("partners", F.col("at") + 2, size)
        )
        return cls(rows.drop("at"), [*prefix_cols, next_col], pair_count)


@dataclass(frozen=True)
class Baskets:
    """Baskets prepared for mining itemsets with a support count of at least `min_count`.

    `items` lists each frequent `item`, its support `count` and an `id` that increases with support.
    `in_large` has one row per large basket and item `id`, flagged `is_held` if the item holds the
    basket out and `is_popular` if the item is a hot key. `free` has one row per basket or basket
    chunk, with `is_large` and the sorted `members` that do not hold it out, each with its holdout
    count `held`; `basket` is null unless it is split across tasks. `total` counts all baskets.

    Rows are repartitioned before aggregations and joins, with partitions scaled to the row count.
    """

    items: DataFrame
    in_large: DataFrame
    free: DataFrame
    total: int
    min_count: int

    @classmethod
    def of(
        cls, rows: DataFrame, min_count: int, small_basket: int = MAX_SMALL_BASKET_SIZE
    ) -> "Baskets":
        """Build baskets from non-null (`basket`, `item`) rows, counting duplicates once."""
        lines = materialise(rows.select("basket", "item"), COMPACT_CODEC)
        parts = _estimate_partitions(lines)
        size = F.col("size")
        rank = F.col("place")
        baskets = _collect_baskets(lines, small_basket, parts)
        entries = baskets.select("basket", "is_large", F.explode("items").alias("item"))
        large_entries = materialise(entries.filter("is_large"))
        large_parts = _estimate_partitions(large_entries)
        sizes = materialise(
            large_entries.groupBy("basket").agg(F.count("*").alias("size"))
        )
        with_size = salted_join(large_entries, sizes, ["basket"], parts=large_parts)
        size_window = Window.partitionBy("item").orderBy(size.desc(), "basket")
        held_out = materialise(
            with_size.withColumn("place", F.row_number().over(size_window))
            .filter(rank < min_count)
            .filter(
                (rank < min_count - 1) | (size > _HUGE_BASKET_FACTOR * small_basket)
            )
            .select("basket", "item", F.lit(True).alias("is_held"))
        )
        items = materialise(
            entries.unionByName(held_out, allowMissingColumns=True)
            .groupBy("item")
            .agg(
                F.count_if(F.isnull("is_held")).alias("count"),
                F.count("is_held").alias("held"),
            )
            .filter(F.col("count") >= min_count)
            .orderBy("count", "item")
            .withColumn("id", F.monotonically_increasing_id())
            .withColumn("is_popular", F.col("count") > ROWS_PER_SALT)
        )
        salt = F.when(
            size > _ITEMS_PER_TASK, assign_salt(F.ceil(size / _ITEMS_PER_TASK), "id")
        )
        flagged = salted_join(
            with_size, held_out, ["basket", "item"], "left", parts=large_parts
        )
        in_large = materialise(
            salted_join(flagged, items, ["item"], parts=large_parts)
            .withColumns({"is_held": F.isnotnull("is_held"), "part": salt})
            .select("basket", "id", "is_large", "is_held", "held", "is_popular", "part")
        )
        in_small = salted_join(
            entries.filter(~F.col("is_large")), items, ["item"], parts=parts
        )
        candidate_entries = in_small.unionByName(
            in_large.filter(~F.col("is_held")), allowMissingColumns=True
        )
        candidate_baskets = materialise(
            repartition_by_key(candidate_entries, parts, "basket", "part")
            .groupBy("basket", "part", "is_large")
            .agg(_collect_sorted(F.struct("id", "held", "is_popular")).alias("members"))
            .withColumn("basket", F.when(F.isnotnull("part"), F.col("basket")))
            .drop("part")
        )
        total = baskets.filter(~F.col("is_large")).count() + sizes.count()
        return cls(
            items.select("id", "item", "count"),
            in_large,
            candidate_baskets,
            total,
            min_count,
        )

    def pairs(self) -> DataFrame:
        """Return frequent pairs as (`item`, `count`) structs `a` < `b`, with support `together`."""
        pairs = self._id_pairs()
        parts = _estimate_partitions(pairs)
        lookup = self.items.select("id", F.struct("item", "count"))
        for side in "ab":
            pairs = salted_join(
                pairs, lookup.toDF(side, f"named_{side}"), [side], parts=parts
            )
        cols = ["named_a", "named_b"]
        return pairs.select(
            F.least(*cols).alias("a"), F.greatest(*cols).alias("b"), "together"
        )

    def itemsets(self, max_size: int) -> DataFrame:
        """Return frequent itemsets of size 2 to `max_size`: sorted `items`, support `together`."""
        # Extend itemsets in ascending support order, so hot items have few possible extensions.
        frequent = self._id_pairs()
        prefix_cols = ["a"]
        lists = None
        levels = [frequent.select(F.array("a", "b").alias("ids"), "together")]
        for _ in range(3, max_size + 1):
            extensions = materialise(
                repartition_by_key(
                    frequent, _estimate_partitions(frequent), *prefix_cols
                )
                .groupBy(*prefix_cols)
                .agg(_collect_sorted("b").alias("choices"))
                .filter(F.size("choices") > 1)
            )
            if extensions.isEmpty():
                break
            pruned = (
                lists.among(extensions) if lists else self._partners_among(extensions)
            )
            lists = _PartnerLists.grown(pruned, prefix_cols)
            frequent = materialise(
                lists.counts().filter(F.col("together") >= self.min_count)
            )
            prefix_cols = lists.stem
            levels.append(
                frequent.select(F.array(*prefix_cols, "b").alias("ids"), "together")
            )
        members = union_all(levels).withColumn("id", F.explode("ids"))
        parts = _estimate_partitions(members)
        return (
            repartition_by_key(
                salted_join(members, self.items, ["id"], parts=parts), parts, "ids"
            )
            .groupBy("ids", "together")
            .agg(_collect_sorted("item").alias("items"))
            .select("items", "together")
        )

    def _id_pairs(self) -> DataFrame:
        """Materialise the frequent id pairs `a` < `b` with their support count, `together`.

        Baskets held out by either item add at most the `held` count of `a` to a pair's support.
        """
        counts = _build_split_partner_lists(self.free).counts("held")
        candidates = materialise(
            counts.filter(F.col("together") + F.col("held") >= self.min_count)
        )
        confirmed, unverified = (
            candidates.filter(cond).drop("held") for cond in ("held = 0", "held > 0")
        )
        parts = _estimate_partitions(unverified)
        matches = self._held_back_hits(unverified, parts).select("a", "b", F.lit(1))
        return materialise(
            repartition_by_key(unverified.union(matches), parts, "a", "b")
            .groupBy("a", "b")
            .agg(F.sum("together").alias("together"))
            .filter(F.col("together") >= self.min_count)
            .union(confirmed)
        )

    def _held_back_hits(self, pairs: DataFrame, parts: float) -> DataFrame:
        """Return one row per occurrence of a pair in a basket held out by either item."""
        directed_pairs = pairs.select(
            F.stack(F.lit(2), "a", "b", "b", "a").alias("id", "other")
        )
        held_out = self.in_large.filter("is_held").select("id", "basket")
        entries = self.in_large.select(F.col("id").alias("other"), "basket", "is_held")
        probes = materialise(
            salted_join(directed_pairs, held_out, ["id"], parts=2 * parts)
        )
        matches = salted_join(
            probes, entries, ["other", "basket"], parts=_estimate_partitions(probes)
        )
        is_duplicate = F.col("is_held") & (F.col("id") > F.col("other"))
        return matches.filter(~is_duplicate).select(
            F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")
        )

    def _partners_among(self, choices: DataFrame) -> DataFrame:
        """For each item `a` and basket, collect the item's `choices` in that basket as `partners`.

        Small baskets are enumerated directly; large ones are probed with a semi join.
        """
        prefixes = self.in_large.select(F.col("id").alias("a"), "is_popular", "basket")
        probes = materialise(
            salted_join(prefixes, choices, ["a"], parts=_estimate_partitions(prefixes))
            .withColumn("id", F.explode("choices"))
            .drop("choices")
        )
        parts = _estimate_partitions(probes)
        key = ["id", "basket"]
        matches = salted_join(
            probes, self.in_large.select(key), key, "left_semi", parts=parts
        )
        return (
            repartition_by_key(matches, parts, "a", "basket")
            .groupBy("a", "basket", "is_popular")
            .agg(_collect_sorted("id").alias("partners"))
            .drop("basket")
            .unionByName(
                _build_partner_lists(self.free.filter(~F.col("is_large"))).among(
                    choices
                )
            )
        )


def _estimate_partitions(materialised_df: DataFrame) -> float:
    return materialised_df.count() / _ROWS_PER_TASK


def _collect_sorted(value: Column | str) -> Column:
    return F.sort_array(F.collect_list(value))


def _count_basket_pairs(sizes: DataFrame) -> float:
    return sizes.toDF("size").selectExpr("sum(size / 2 * (size - 1))").first()[0] or 0


def _repartition_for_pairing(
    lists: DataFrame, key: str, pair_count: float
) -> DataFrame:
    """Repartition materialised lists if they have too few partitions for `pair_count` pairs."""
    parts = pair_count / _LISTED_PAIRS_PER_TASK
    needs_repartition = parts > 1 and parts > lists.rdd.getNumPartitions()
    return repartition_by_key(lists, parts, key) if needs_repartition else lists


def _collect_baskets(lines: DataFrame, small_basket: int, parts: float) -> DataFrame:
    """Group materialised lines by `basket` into distinct `items` and an `is_large` flag.

    Baskets that are hot keys always count as large and are salted into rows with disjoint items.
    """
    fraction = hot_key_sample_fraction(ROWS_PER_SALT)
    hot_keys = find_hot_keys(
        lines.select("basket").sample(fraction, seed=0),
        fraction,
        ["basket"],
        ROWS_PER_SALT,
    )
    key = ["basket"]
    is_large = F.size("items") > small_basket
    if not hot_keys.isEmpty():
        salt = assign_salt(F.col("_salts"), "item").alias("salt")
        salted = (
            lines.join(F.broadcast(hot_keys), "basket")
            .select("basket", "item", salt)
            .distinct()
        )
        unsalted = lines.join(F.broadcast(hot_keys), "basket", "left_anti")
        lines = unsalted.unionByName(salted, allowMissingColumns=True)
        key = ["basket", "salt"]
        is_large = is_large | F.isnotnull("salt")
    grouped = (
        repartition_by_key(lines, parts, *key)
        .groupBy(key)
        .agg(F.collect_set("item").alias("items"))
    )
    return materialise(
        grouped.select("basket", "items", is_large.alias("is_large")), COMPACT_CODEC
    )


def _build_partner_lists(baskets: DataFrame) -> _PartnerLists:
    """Build partner lists for each item `a` from materialised baskets of sorted `members`."""
    pair_count = _count_basket_pairs(baskets.select(F.size("members.is_popular")))
    exploded_members = F.posexplode("members").alias("at", "member")
    lists = (
        _repartition_for_pairing(baskets, "members", pair_count)
        .withColumn("ids", F.col("members.id"))
        .select("ids", exploded_members)
        .filter(F.col("at") + 1 < F.size("ids"))
        .select(
            "member.*", F.slice("ids", F.col("at") + 2, F.size("ids")).alias("partners")
        )
    )
    return _PartnerLists(lists.withColumnRenamed("id", "a"), ["a"], pair_count)


def _build_split_partner_lists(baskets: DataFrame) -> _PartnerLists:
    """Like `_build_partner_lists`, but also handle split baskets (those with non-null `basket`)."""
    unsplit_lists = _build_partner_lists(baskets.filter(F.isnull("basket")))
    chunks = materialise(baskets.filter(F.isnotnull("basket")))
    entries = ensure_parallelism(chunks.select("basket", F.inline("members")), "id")
    chunk_items = chunks.select("basket", F.col("members.id").alias("ids"))
    split_lists = (
        salted_join(entries, chunk_items, ["basket"], "inner", _ITEMS_PER_TASK)
        .withColumn(
            "partners", F.filter("ids", lambda other_id: other_id > F.col("id"))
        )
        .filter(F.size("partners") > 0)
        .withColumnRenamed("id", "a")
    )
    sizes = chunks.groupBy("basket").agg(F.sum(F.size("members"))).drop("basket")
    lists = unsplit_lists.rows.union(split_lists.select(unsplit_lists.rows.columns))
    return _PartnerLists(
        lists, ["a"], unsplit_lists.pair_count + _count_basket_pairs(sizes)
    )
