"""A MinHash LSH forest, stored as a table of sorted labels.

Based on Bawa, Condie and Ganesan, "LSH Forest: self-tuning indexes for similarity search" (2005).
In each tree, a text's label is a string of MinHash values. The sorted labels form the leaves of a
prefix trie, so the texts under any node are contiguous. Shorter prefixes increase recall at the
cost of more candidates, without recomputing any signatures.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join
from tallyhouse.storage.scratch import materialise

_VALUE_BYTES = 2


@dataclass(frozen=True)
class LSHForest:
    """A forest of `trees` prefix tries, each `depth` MinHash values deep."""

    trees: int = 32
    depth: int = 8

    def recall(
        self, similarity: float | np.ndarray, prefix_len: int
    ) -> float | np.ndarray:
        """Return the probability that a pair with this similarity shares a prefix in any tree."""
        return 1 - (1 - similarity**prefix_len) ** self.trees

    def similarity(self, matching_trees: int, prefix_len: int) -> float:
        """Return the maximum-likelihood similarity given prefix matches in `matching_trees`."""
        return (matching_trees / self.trees) ** (1 / prefix_len)

    def longest_prefix(
        self, similarities: np.ndarray, weights: np.ndarray, target_recall: float
    ) -> int:
        """Return the longest prefix length whose weighted recall meets `target_recall`, or 1."""
        for prefix_len in range(self.depth, 1, -1):
            if (
                np.average(self.recall(similarities, prefix_len), weights=weights)
                >= target_recall
            ):
                return prefix_len
        return 1

    def leaves(self, signatures_df: DataFrame, min_prefix_len: int) -> DataFrame:
        """Materialise the trie leaves: a `root` and a `path` per tree for each `signature`.

        The input should already be materialised. Searches never use a prefix shorter than
        `min_prefix_len`, so the tree index and that prefix are hashed into `root`, and `path` is
        the rest of the label. Leaves with a unique root cannot match anything and are dropped.
        """
        label_bytes = self.depth * _VALUE_BYTES
        root_bytes = min_prefix_len * _VALUE_BYTES
        labels = [
            F.substring("signature", tree * label_bytes + 1, label_bytes)
            for tree in range(self.trees)
        ]
        other_columns = [name for name in signatures_df.columns if name != "signature"]
        labels_df = signatures_df.select(
            *other_columns, F.posexplode(F.array(*labels)).alias("tree", "label")
        )
        leaves_df = labels_df.select(
            F.xxhash64("tree", F.substring("label", 1, root_bytes)).alias("root"),
            F.substring("label", root_bytes + 1, label_bytes).alias("path"),
            *other_columns,
        )
        shared_roots_df = materialise(
            leaves_df.groupBy("root").count().filter("count > 1").select("root")
        )
        matched_df = materialise(
            salted_join(leaves_df, shared_roots_df, ["root"], "left_semi")
        )
        return materialise(matched_df.orderBy("root", "path", *other_columns))


def trie_node_id(depth: int) -> Column:
    """Return the id of the trie node `depth` levels below `root` along a leaf's `path`."""
    return F.xxhash64("root", F.substring("path", 1, depth * _VALUE_BYTES))
