"""Similarity self-join of documents, using the Jaccard similarity of their word shingles.

Exact duplicates are collapsed first. An LSH forest then generates candidates. Its prefix length is
reduced until the estimated recall meets the target, before any text is read again.

Candidate pairs are never materialised. Texts that collide in the forest are partitioned into cells
of bounded size, and each pair of cells sharing a trie node forms a tile, which one task verifies
exactly. A tile returns one row per linked text, so pairs are counted but never written.

A near-duplicate cluster that spans several cells is first compared with one text, its leader. Texts
close to the leader form a core. Jaccard distance satisfies the triangle inequality, so links within
a core are inferred without pairwise comparison, and its cost is linear in its size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import binary_column, map_chunks
from tallyhouse.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    select_distinct_documents,
    short_lived_shuffles,
)
from tallyhouse.llm.lsh_forest import LSHForest, trie_node_id
from tallyhouse.llm.shingles import Shingles
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import salted_join
from tallyhouse.storage.scratch import materialise, materialise_with_cleanup

# Fixed overhead added to each text's shingle count, so that cells of short texts are bounded too.
_TEXT_WEIGHT = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose `width`-word shingle sets have a similarity of at least `threshold`.

    LSH prefixes are shortened until a text's weakest link is found with probability `recall`. A
    cell holds about `cell_shingles` shingles, which bounds task memory without affecting results.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.9999
    forest: LSHForest = LSHForest()
    cell_shingles: int = 1 << 18

    def sign(self, chunk: pa.RecordBatch) -> dict:
        """Compute each document's shingle digest, weight and MinHash signature.

        The digest is null if the document has no words or a null id.
        """
        shingles = Shingles.of(chunk["text"], self.width)
        num_hashes = self.forest.trees * self.forest.depth
        offsets = np.arange(len(chunk) + 1)
        is_eligible = shingles.has_words & np.asarray(chunk["doc_id"].is_valid())
        digests = binary_column(shingles.digests().ravel(), offsets * 2)
        return {
            **{name: chunk[name] for name in DOCUMENT_KEY},
            "digest": digests.take(pa.array(offsets[:-1], mask=~is_eligible)),
            "weight": np.diff(shingles.bounds) + _TEXT_WEIGHT,
            "signature": binary_column(
                shingles.min_hashes(num_hashes).ravel(), offsets * num_hashes
            ),
        }

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return the link count and minimum reachable id for each linked text in the tile."""
        tile = tile.sort_by("is_second")
        ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        split_index = len(tile) - np.count_nonzero(tile["is_second"].to_numpy())
        left = slice(0, split_index)
        right = slice(split_index % len(tile), len(tile))
        matrix = Shingles.of(tile["text"].combine_chunks(), self.width).similarities(
            left, right
        )
        rows, columns = np.nonzero(np.triu(matrix >= self.threshold, 1 - right.start))
        src = np.concatenate([rows, columns + right.start])
        dst = np.concatenate([columns + right.start, rows])
        links = np.zeros(len(tile), np.int64)
        np.add.at(links, src, copies[dst])
        stats = {"reached": _min_reachable_ids(ids, src, dst), "links": links}
        return pa.table({"text_no": tile["text_no"], "doc_id": ids, **stats}).filter(
            links > 0
        )

    def compare_with_leader(self, cell: pa.Table) -> pa.Table:
        """Return each follower in the cell with its leader's id and its similarity to the leader."""
        cell = cell.sort_by("is_follower")
        shingles = Shingles.of(cell["text"].combine_chunks(), self.width)
        similarity = shingles.similarities(slice(0, 1), slice(1, None))[0]
        followers = cell.slice(1).select(["text_no", "doc_id", "copies", "leader"])
        with_id = followers.append_column(
            "reached", pa.repeat(cell["doc_id"][0], len(followers))
        )
        return with_id.append_column("similarity", pa.array(similarity))


def _min_reachable_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id reachable from each text along the edges from `src` to `dst`."""
    min_ids = ids.copy()
    while (min_ids[dst] < min_ids[src]).any():
        np.minimum.at(min_ids, src, min_ids[dst])
    return min_ids


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    """Keep the first document per digest, adding its row count (`copies`) and a `text_no`."""
    first = F.min(F.struct(*DOCUMENT_KEY, "weight", "signature")).alias("first")
    copies = F.count("*").alias("copies")
    texts = signatures.dropna(subset="digest").groupBy("digest").agg(first, copies)
    text_no = F.monotonically_increasing_id().alias("text_no")
    return materialise(texts.select(text_no, "digest", "copies", "first.*"))


def _assign_leaders(members: DataFrame) -> DataFrame:
    """Return (`text_no`, `weight`, `leader`, `trees`) for each text that shares a trie node.

    A node's leader is its minimum `text_no`, and each text is assigned its minimum leader. `trees`
    is the fewest trees in which a text collides with any one of its leaders, which indicates how
    weak its weakest link may be. It is null for a text that leads all of its nodes.
    """
    nodes = members.groupBy("node").agg(
        F.min("text_no").alias("leader"), F.count("*").alias("n")
    )
    # A text has at most one row per tree, and both aggregations reuse this one shuffle.
    collisions = salted_join(members, nodes.filter("n > 1"), ["node"]).repartition(
        "text_no"
    )
    tree_count = F.when(F.col("leader") != F.col("text_no"), F.col("count"))
    return materialise(
        collisions.groupBy("text_no", "weight", "leader")
        .count()
        .groupBy("text_no", "weight")
        .agg(F.min("leader").alias("leader"), F.min(tree_count).alias("trees"))
    )


def _estimate_prefix_length(
    followers: DataFrame, prefix: int, join: JaccardJoin
) -> int:
    """Estimate the prefix length needed for the target recall from the matches at `prefix`.

    Each match is weighted by the inverse of its detection probability. One extra match is assumed
    exactly at the threshold, so that finding few links is not mistaken for perfect recall.
    """
    histogram = followers.dropna(subset="trees").groupBy("trees").count().collect()
    observed = [
        (join.forest.similarity(trees, prefix), count) for trees, count in histogram
    ]
    similarities, counts = np.array([(join.threshold, 1), *observed]).T
    similarities = np.maximum(similarities, join.threshold)
    weights = counts / join.forest.recall(similarities, prefix)
    return join.forest.longest_prefix(similarities, weights, join.recall)


def _generate_candidates(
    texts: DataFrame, join: JaccardJoin
) -> tuple[DataFrame, DataFrame]:
    """Return trie node members and their leaders, at a prefix that meets the target recall."""
    min_prefix = join.forest.longest_prefix(
        np.array([join.threshold]), np.ones(1), join.recall
    )
    leaves = join.forest.leaves(
        texts.select("text_no", "weight", "signature"), min_prefix
    )
    prefix = join.forest.depth
    while True:
        members = leaves.select(
            trie_node_id(prefix - min_prefix).alias("node"), "text_no", "weight"
        )
        followers = _assign_leaders(members)
        target_prefix = (
            _estimate_prefix_length(followers, prefix, join)
            if prefix > min_prefix
            else min_prefix
        )
        if target_prefix >= prefix:
            return members, followers.drop("trees")
        prefix = max(target_prefix, min_prefix)


def _assign_cells(texts: DataFrame, group_col: str, cell_shingles: int) -> DataFrame:
    """Assign each text a `cell`, hash-partitioning its group into `parts` based on total weight."""
    parts = texts.groupBy(group_col).agg(
        F.ceil(F.sum("weight") / cell_shingles).alias("parts")
    )
    with_parts = salted_join(
        texts, materialise(parts.filter("parts > 1")), [group_col], "left"
    )
    cell = F.xxhash64(group_col, F.pmod(F.xxhash64("text_no"), "parts"))
    return with_parts.fillna({"parts": 1}).withColumn("cell", cell)


def _find_cluster_cores(
    followers: DataFrame, candidate_docs: DataFrame, join: JaccardJoin, closeness: float
) -> DataFrame:
    """Return texts in multi-cell clusters with at least `closeness` similarity to their leader."""
    multi_cell = _assign_cells(followers, "leader", join.cell_shingles).filter(
        "parts > 1"
    )
    members = multi_cell.select(
        "text_no", "leader", "cell", F.lit(True).alias("is_follower")
    )
    leaders = members.withColumns(
        {"text_no": F.col("leader"), "is_follower": F.lit(False)}
    )
    cells = (
        materialise(members.union(leaders.distinct()))
        .join(candidate_docs, "text_no")
        .groupBy("cell")
    )
    schema = "text_no long, doc_id long, copies long, leader long, reached long, similarity double"
    similarities = cells.applyInArrow(
        lambda cell: join.compare_with_leader(cell), schema
    )
    core_members = similarities.filter(F.col("similarity") >= closeness)
    return materialise(core_members.withColumnRenamed("leader", "core"))


def _build_core_links(cores: DataFrame) -> DataFrame:
    """Link each text to the rest of its core, using the output schema of `JaccardJoin.verify`."""
    sizes = cores.groupBy("core").agg(F.sum("copies").alias("size"))
    links = (F.col("size") - F.col("copies")).alias("links")
    return salted_join(cores, sizes, ["core"]).select(
        "text_no", "doc_id", "reached", links
    )


def _assign_tiles(cell_members: DataFrame) -> DataFrame:
    """Assign each text one tile per cell it shares a node with, excluding its own core's cells."""
    cells = cell_members.selectExpr(
        "node", "core AS other_core", "cell AS other"
    ).distinct()
    core_cells = materialise(cells.filter("other_core IS NOT NULL"))
    # Join at core level first, so that a text never fans out to all the cells of its own core.
    core_matches = salted_join(
        cell_members, core_cells.drop("other").distinct(), ["node"]
    )
    cross_core_matches = materialise(core_matches.filter("NOT core <=> other_core"))
    cell_matches = salted_join(
        cell_members, cells.filter("other_core IS NULL"), ["node"]
    ).unionByName(salted_join(cross_core_matches, core_cells, ["node", "other_core"]))
    return cell_matches.select(
        "text_no",
        F.least("cell", "other").alias("first_cell"),
        F.greatest("cell", "other").alias("second_cell"),
        (F.col("cell") > F.col("other")).alias("is_second"),
    ).distinct()


def _find_similarity_links(
    docs: DataFrame, texts: DataFrame, join: JaccardJoin, closeness: float
) -> DataFrame:
    """Resolve each candidate pair once, by inference within a core or verification in a tile."""
    members, followers = _generate_candidates(texts, join)
    candidates = texts.join(followers, "text_no", "left_semi")
    candidate_keys = candidates.select("text_no", "copies", *DOCUMENT_KEY)
    candidate_docs = materialise(
        docs.join(candidate_keys, DOCUMENT_KEY).dropDuplicates(
            [*DOCUMENT_KEY, "text_no"]
        )
    )
    cores = _find_cluster_cores(followers, candidate_docs, join, closeness)
    with_core = followers.join(cores.select("text_no", "core"), "text_no", "left")
    with_group = with_core.withColumn("group", F.xxhash64("leader", F.isnull("core")))
    cells = _assign_cells(with_group, "group", join.cell_shingles).select(
        "text_no", "core", "cell"
    )
    cell_members = materialise(members.drop("weight").join(cells, "text_no"))
    tiles = (
        _assign_tiles(cell_members)
        .join(candidate_docs, "text_no")
        .groupBy("first_cell", "second_cell")
    )
    schema = "text_no long, doc_id long, reached long, links long"
    verified = tiles.applyInArrow(lambda tile: join.verify(tile), schema)
    return verified.unionByName(_build_core_links(cores))


def _assign_classes(docs: DataFrame, join: JaccardJoin, closeness: float) -> DataFrame:
    schema = "doc_id long, text_hash int, digest binary, weight long, signature binary"
    signatures = materialise(map_chunks(docs, join.sign, schema, max_bytes=1 << 19))
    texts = _deduplicate_texts(signatures)
    verified = materialise_with_cleanup(
        docs.sparkSession, lambda: _find_similarity_links(docs, texts, join, closeness)
    )
    components = connected_components(
        verified.select("doc_id", "reached").toDF("a", "b")
    )
    link_counts = verified.groupBy("text_no").agg(F.sum("links").alias("links"))
    classes_by_digest = (
        texts.join(link_counts, "text_no", "left")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "digest",
            F.coalesce("component", "doc_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    digests = signatures.select(*DOCUMENT_KEY, "digest")
    singletons = digests.filter("digest IS NULL").withColumns(
        {"class_id": digests.doc_id, "n_links": F.lit(0)}
    )
    classified = salted_join(
        digests.filter("digest IS NOT NULL"), classes_by_digest, ["digest"]
    )
    return classified.unionByName(singletons).drop("digest")


def _materialize_classes(
    docs: DataFrame, join: JaccardJoin, closeness: float
) -> DataFrame:
    """Materialise the classes. `closeness` is a core member's minimum similarity to its leader.

    If it is at least the threshold, each core lies within one class. If it is at least halfway
    between the threshold and 1, every pair in a core is also linked. Only then is `n_links` exact.
    """
    spark = docs.sparkSession
    with short_lived_shuffles(spark):
        return materialise_with_cleanup(
            spark, lambda: _assign_classes(select_keyed_texts(docs), join, closeness)
        )


def similarity_classes(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return the `DOCUMENT_KEY` columns, `class_id` and `n_links` for each row.

    `n_links` counts the other rows whose full-text similarity is at or above the threshold,
    including identical texts and duplicate rows. `class_id` is the minimum `doc_id` in the row's
    connected component. A text shorter than the shingle width is treated as one shingle.

    A row with a null, empty or blank text, or with a null id, has no links and uses its own id as
    its class. Classes are labelled by id, so different texts with the same id may share a class.
    Empty input produces empty output.
    """
    return _materialize_classes(docs, join, closeness=(1 + join.threshold) / 2)


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the minimum id in each of the `similarity_classes`, with all its columns.

    Rows with the same id and text are deduplicated. All other rows with no words or a null id are
    kept.
    """
    classes = _materialize_classes(docs, join, closeness=join.threshold)
    return select_distinct_documents(docs, classes.filter("doc_id <=> class_id"))
