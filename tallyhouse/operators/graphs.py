"""Connected components and PageRank over an undirected edge list with columns `a` and `b`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import repartition_by_key
from tallyhouse.operators.joins import (
    explode_salts,
    assign_salt,
    salted_join,
    compute_salt_count,
)
from tallyhouse.storage.scratch import iterate, materialise

# Planning time grows with plan size, so scores are materialised periodically to truncate lineage.
_ITERATIONS_PER_PLAN = 5
_ARCS_PER_TASK = 2_000_000


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy("a").agg(F.min("b")).toDF("b", "least")
    joined = salted_join(links, min_neighbours, ["b"], "left")
    return joined.select("a", F.coalesce("least", "b").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = links.groupBy("a").agg(F.min("b").alias("least"))
    new_source = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    joined = salted_join(links, min_neighbours, ["a"])
    return joined.select(new_source.alias("a"), F.col("least").alias("b")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = links.select(
        F.stack(F.lit(2), "a", F.lit(True), "b", F.lit(False)).alias("node", "out")
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("out") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its `component`; the minimum itself gets no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They never add edges and shorten paths geometrically, whereas
    label propagation needs one iteration per hop. Edges are directed from the larger node, `a`.
    """
    links = materialise(
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    star_forest = iterate(
        links,
        step=lambda current: _small_star(materialise(_large_star(current))),
        until=lambda current, _: _is_star_forest(current),
    )
    return star_forest.toDF("node", "component")


def page_rank(
    edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute PageRank weighted by edge `weight`, returning (`node`, `neighbours`, `score`).

    Edges of high-degree nodes are salted once, and each iteration replicates the node's score to
    every salt. Partitions scale with the edge count, and numeric ids are shuffled instead of names.
    """
    both_directions = F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
    arcs = materialise(edges.select(both_directions, "weight"))
    parts = arcs.count() / _ARCS_PER_TASK
    num_salts = compute_salt_count(F.col("neighbours"))
    nodes = materialise(
        arcs.groupBy("a")
        .agg(F.count("*").alias("neighbours"), F.sum("weight").alias("strength"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    target_ids = nodes.select("a", "id").toDF("b", "target")
    indexed_arcs = materialise(
        salted_join(arcs, target_ids, ["b"], parts=parts).drop("b")
    )
    transitions = materialise(
        salted_join(indexed_arcs, nodes, ["a"], parts=parts).select(
            "id",
            assign_salt(num_salts, "target").alias("salt"),
            "target",
            (F.col("weight") / F.col("strength")).alias("share"),
        )
    )
    if parts > 1:
        transitions = repartition_by_key(transitions, parts, "id", "salt")
    uniform_score = 1 / max(nodes.count(), 1)
    incoming_score = F.sum(F.col("score") * F.col("share"))
    scores = nodes.select("id", "neighbours", F.lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialise(scores)
        scores = (
            transitions.join(
                scores.withColumn("salt", explode_salts(num_salts)), ["id", "salt"]
            )
            .groupBy(F.col("target").alias("id"))
            .agg(
                F.count("*").alias("neighbours"),
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                ),
            )
        )
    node_names = nodes.select("id", F.col("a").alias("node"))
    return scores.join(node_names, "id").select("node", "neighbours", "score")
