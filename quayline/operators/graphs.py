"""Graph algorithms over a table of edges with the columns ``source`` and ``target``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.operators.joins import (
    GroupSummary,
    explode_shards,
    fits_broadcast,
    get_shard_count,
    estimate_size_bytes,
)
from quayline.runtime.session import create_empty_df, create_small_df
from quayline.runtime.workspace import materialize, materialize_with_metrics

# Once the contracted graph has at most this many edges, finish with union-find in a single task.
LAST_STEP_EDGES = 200_000

_COMPONENTS_SCHEMA = "node bigint, component bigint"

# Real node IDs are prefixed so that the empty string can be reserved for the virtual pool node.
_NODE_PREFIX, _POOL = ".", ""


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its connected ``component``. Node IDs must be integers.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each node is merged into the neighbour with
    the lowest hash, which shrinks the graph by a constant factor on average, so even a path graph takes O(log n)
    steps. Labels are then propagated back through the steps in reverse order.
    """
    mappings = []
    edges = materialize(edges.select("source", "target"))
    for step in count():
        representatives = _choose_representatives(edges, seed=step)
        mappings.append(representatives.frame.select("node", "leader"))
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, representatives), edges=F.count("*")
        )
        if metrics["edges"] <= LAST_STEP_EDGES:
            break

    labels = (
        _union_find(edges)
        if metrics["edges"]
        else create_empty_df(edges.sparkSession, _COMPONENTS_SCHEMA)
    )
    for mapping in reversed(mappings):
        # Both sides are materialized, which lets AQE split the skewed partition of a representative with many nodes.
        joined = mapping.join(
            labels.withColumnRenamed("node", "leader").hint("merge"), "leader", "left"
        )
        labels = materialize(
            joined.select("node", F.coalesce("component", "leader").alias("component"))
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> GroupSummary:
    """Map each ``node`` to its representative (``leader``): the lowest-hash node among itself and its neighbours."""
    endpoints = edges.select(
        "source", "target", F.explode(F.array("source", "target")).alias("node")
    )
    candidates = endpoints.select(
        "node", F.explode(F.array("source", "target")).alias("choice")
    )
    representatives = candidates.groupBy("node").agg(
        F.min_by("choice", F.xxhash64(F.lit(seed), "choice")).alias("leader"),
        (F.count("*") / 2).alias("degree"),
    )
    return GroupSummary(representatives, ["node"], "degree")


def _contract_edges(edges: DataFrame, representatives: GroupSummary) -> DataFrame:
    """Replace each endpoint with its representative, then drop self-loops and duplicate edges."""
    for endpoint in ("source", "target"):
        joined = representatives.joined_to(edges.withColumn("node", F.col(endpoint)))
        edges = joined.select(
            *edges.columns, F.col("leader").alias(f"{endpoint}_leader")
        )
    endpoints = ("source_leader", "target_leader")
    cross_edges = edges.filter("source_leader <> target_leader")
    return cross_edges.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    ).distinct()


def _union_find(edges: DataFrame) -> DataFrame:
    """Compute connected components in a single task, for a graph with at most ``LAST_STEP_EDGES`` edges."""

    def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for source, target in zip(
                batch["source"].to_pylist(), batch["target"].to_pylist(), strict=True
            ):
                parent[find_root(source)] = find_root(target)
        columns = {
            "node": list(parent),
            "component": [find_root(node) for node in parent],
        }
        yield pa.record_batch(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )

    return edges.coalesce(1).mapInArrow(label_components, _COMPONENTS_SCHEMA)


def page_rank(
    links: DataFrame, iterations: int, damping: float, checkpoint_every: int = 5
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct links with string node IDs and a ``weight``.

    Dangling nodes (those with no outgoing links) distribute their score evenly across all nodes. A virtual pool node
    holds their total score and links to every node. Each iteration is therefore a single join and aggregation, with
    no need to collect the total on the driver.
    """
    spark = links.sparkSession
    prefixed = {
        endpoint: F.concat(F.lit(_NODE_PREFIX), endpoint)
        for endpoint in ("source", "target")
    }
    links = materialize(links.withColumns(prefixed))
    endpoints = links.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("weight").alias("leaving"), F.count("*").alias("degree")
    )
    nodes = GroupSummary(
        degrees,
        ["node"],
        "degree",
        count=F.count("*"),
        dead_ends=F.count_if(F.isnull("leaving")),
    )
    node_count = nodes.measured["count"]
    if node_count == 0:
        return create_empty_df(spark, "node string, score double")

    # The uniform distribution is used for teleportation, for dangling nodes and as the initial scores.
    pool_rows = [(_POOL, nodes.measured["dead_ends"] / node_count, node_count)]
    uniform_scores = (
        nodes.frame.select("node", F.lit(1 / node_count).alias("score"), "degree")
        .union(
            create_small_df(
                spark, pool_rows, "node string, score double, degree bigint"
            )
        )
        .select("node", "score", get_shard_count("degree").alias("shards"))
    )
    transitions = _build_transitions(links, nodes, uniform_scores, damping)
    transitions, metrics = materialize_with_metrics(
        transitions, size_bytes=estimate_size_bytes(transitions)
    )
    is_sharded = not fits_broadcast(metrics["size_bytes"])
    transitions = (
        materialize(_with_source_shard(transitions, nodes)).hint("merge")
        if is_sharded
        else F.broadcast(transitions)
    )

    source_columns = [F.col("node").alias("source"), F.col("score").alias("held")]
    join_keys = ["source", "shard"] if is_sharded else ["source"]
    if is_sharded:
        source_columns.append(explode_shards("shards").alias("shard"))
    new_score = F.sum(damping * F.col("share") * F.col("held") + F.col("base")).alias(
        "score"
    )
    shard_count = F.max("shards").alias("shards")
    scores = uniform_scores
    for iteration in range(1, iterations + 1):
        scores = (
            scores.select(source_columns)
            .join(transitions, join_keys)
            .groupBy("node")
            .agg(new_score, shard_count)
        )
        if iteration % checkpoint_every == 0 and iteration < iterations:
            scores = materialize(scores)
    original_id = F.substr("node", F.lit(len(_NODE_PREFIX) + 1))
    return scores.filter(F.col("node") != _POOL).select(
        original_id.alias("node"), "score"
    )


def _build_transitions(
    links: DataFrame, nodes: GroupSummary, uniform_scores: DataFrame, damping: float
) -> DataFrame:
    """Compute the transition weight (``share``) from each ``source`` to each ``node``, including to and from the pool.

    Transitions from the pool also carry the target node's constants: its ``base`` score and its number of ``shards``.
    """
    by_source = nodes.joined_to(links.withColumnRenamed("source", "node"))
    direct = by_source.selectExpr(
        "node AS source", "target AS node", "weight / leaving AS share"
    )
    to_dangling = nodes.joined_to(direct).filter("leaving IS NULL")
    to_pool = to_dangling.groupBy("source").agg(
        F.lit(_POOL).alias("node"), F.sum("share").alias("share")
    )
    share = F.col("score")
    from_pool = uniform_scores.select(
        F.lit(_POOL).alias("source"),
        "node",
        share.alias("share"),
        ((1 - damping) * share).alias("base"),
        "shards",
    )
    return (
        direct.unionByName(to_pool)
        .unionByName(from_pool, allowMissingColumns=True)
        .fillna(0.0, "base")
    )


def _with_source_shard(transitions: DataFrame, nodes: GroupSummary) -> DataFrame:
    """Salt each source's transitions into one shard per replica of its score. The pool has the most shards."""
    by_source = nodes.joined_to(
        transitions.withColumnRenamed("node", "target").withColumnRenamed(
            "source", "node"
        )
    )
    shard = F.pmod(
        F.xxhash64("target"),
        get_shard_count(F.coalesce("degree", F.lit(nodes.measured["count"]))),
    )
    sharded = by_source.withColumn("shard", shard).drop("leaving", "degree")
    return sharded.withColumnRenamed("node", "source").withColumnRenamed(
        "target", "node"
    )
