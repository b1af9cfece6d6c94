"""Cluster near-duplicate nodes without enumerating all pairs in any LSH bucket.

Nodes that match in a band share a bucket. The best-connected node of a bucket is its pivot, and all buckets with the
same pivot form a star. Each member is first compared with its pivot, which merges most groups in linear time. Only
stars that still span several groups are searched further, using bounded-size tiles and cross-group comparisons only.
The resulting groups are the same as those from an all-pairs comparison within each bucket.

Two linear steps shrink oversized stars before that search. Members that cannot have any link are pruned. The rest are
randomly partitioned into blocks and compared within each block, repeatedly, while the cost keeps dropping fast enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.llm import hyperminhash
from quayline.llm.batches import map_text_batches
from quayline.llm.identity import DOC_KEY_COLUMNS, document_key
from quayline.llm.likeness import LINKS_SCHEMA, SimilarityCriterion
from quayline.operators.graphs import connected_components
from quayline.operators.joins import GroupSummary
from quayline.runtime.workspace import materialize, materialize_with_metrics

# Block capacity in shingles, including a fixed overhead per member. A tile holds one or two blocks.
BLOCK_SHINGLES = 2**20

_MEMBER_OVERHEAD = 512
# A star is oversized if the members outside its largest group fill more than this many blocks.
_FEW_BLOCKS = 2


def find_linked_groups(
    docs: DataFrame, nodes: DataFrame, criterion: SimilarityCriterion
) -> DataFrame:
    """Return the ``group`` of each linked ``node``. The group ID is the ID of one of its nodes.

    Each node has ``registers``, ``n_shingles``, ``rows`` (its row count in ``docs``) and ``first`` (its first row's key).
    """
    members = _get_star_members(nodes, criterion)
    candidates = materialize(
        nodes.join(members.select("node").distinct(), "node").drop("digest")
    )
    shingle_sets = _build_shingle_sets(docs, candidates, criterion)
    members = members.filter(F.col("node") != F.col("pivot"))
    groups = _find_components(
        _verify_candidate_pairs(
            members.select("node", "pivot"), candidates, shingle_sets, criterion
        )
    )

    def merge_linked_groups(tiles: DataFrame, groups: DataFrame) -> DataFrame:
        enriched = tiles.join(candidates.select("node", "registers"), "node").join(
            shingle_sets, "node"
        )
        by_tile = enriched.groupBy("pivot", "row", "column")
        links = by_tile.applyInArrow(
            lambda tile: criterion.links_in_tile(tile), LINKS_SCHEMA
        )
        links, metrics = materialize_with_metrics(links, links=F.count("*"))
        return (
            _find_components(links.union(groups.select("node", "group")))
            if metrics["links"]
            else groups
        )

    stars = _StarSearchState(members.filter(F.size("bands") > 0), groups)
    if stars.crowded_tiles:
        stars = _StarSearchState(stars.without_loners(shingle_sets, criterion), groups)
    costs = [math.inf, math.inf]
    while 0 < stars.crowded_tiles <= costs[-2] / 2:
        costs.append(stars.crowded_tiles)
        groups = merge_linked_groups(stars.random_blocks(seed=len(costs)), groups)
        stars = _StarSearchState(stars.members, groups)
    return merge_linked_groups(stars.all_tiles(), groups)


class _StarSearchState:
    """Tracks star ``members``, their current groups and the remaining search work.

    Members of a star's ``largest`` group go in its ``silent`` (passive) blocks, and the rest in ``asking`` (query) blocks.
    """

    def __init__(self, members: DataFrame, groups: DataFrame):
        grouped = members.drop("group").join(groups, "node", "left")
        self.members = materialize(
            grouped.withColumn("group", F.coalesce("group", "node"))
        )
        load = F.sum(
            F.least(F.col("n_shingles") + _MEMBER_OVERHEAD, F.lit(BLOCK_SHINGLES))
        )
        group_stats = self.members.groupBy("pivot", "group").agg(
            load.alias("load"), F.count("*").alias("nodes")
        )
        star_stats = group_stats.groupBy("pivot").agg(
            F.max_by("group", "load").alias("largest"),
            F.ceil(F.max("load") / BLOCK_SHINGLES).alias("silent"),
            F.ceil((F.sum("load") - F.max("load")) / BLOCK_SHINGLES).alias("asking"),
            F.sum("nodes").alias("nodes"),
        )
        query_blocks = F.col("asking")
        tile_count = F.zeroifnull(
            F.sum(
                F.when(
                    query_blocks > _FEW_BLOCKS,
                    query_blocks * (query_blocks + F.col("silent")),
                )
            )
        )
        self._summary = GroupSummary(
            star_stats, ["pivot"], "nodes", needed=query_blocks > 0, tiles=tile_count
        )
        self.crowded_tiles = self._summary.measured["tiles"]

    def without_loners(
        self, shingle_sets: DataFrame, criterion: SimilarityCriterion
    ) -> DataFrame:
        """Return the members, excluding those in oversized stars with too many unshared shingles to be linked there.

        This empties stars whose documents only share a common passage, without any pairwise comparison.
        """
        oversized = self._members_above(_FEW_BLOCKS).select("node", "pivot")
        node_info = F.struct("node", F.size("shingles").cast("bigint").alias("size"))
        postings = shingle_sets.join(oversized, "node", "left_semi").select(
            node_info.alias("holder"), F.explode("shingles").alias("it")
        )
        shingle_counts = postings.groupBy("it").agg(
            F.count("*").alias("sets"), F.min("holder").alias("holder")
        )
        unshared_counts = (
            shingle_counts.filter(F.col("sets") == 1)
            .groupBy("holder.node", "holder.size")
            .count()
        )
        isolated = unshared_counts.filter(
            ~criterion.is_reached(F.col("size") - F.col("count"), F.col("size"))
        )
        return self.members.join(
            oversized.join(isolated, "node", "left_semi"),
            ["node", "pivot"],
            "left_anti",
        )

    def random_blocks(self, seed: int) -> DataFrame:
        """Assign each member of an oversized star to one random tile."""
        block = F.pmod(
            F.xxhash64(F.lit(seed), "node"), F.col("asking") + F.col("silent")
        )
        return _assign_to_cells(
            self._members_above(_FEW_BLOCKS),
            block,
            block,
            _is_outside_largest_group(),
            F.lit(True),
        )

    def all_tiles(self) -> DataFrame:
        """Build tiles that pair every query block with every block. Two passive blocks need no comparison."""
        node_hash = F.xxhash64("node")
        block = F.col("block")
        partner = F.col("partner")
        block_id = F.when(
            _is_outside_largest_group(), F.pmod(node_hash, "asking")
        ).otherwise(F.col("asking") + F.pmod(node_hash, "silent"))
        partner_ids = F.sequence(
            F.lit(0),
            F.col("asking")
            + F.when(_is_outside_largest_group(), F.col("silent")).otherwise(0)
            - 1,
        )
        replicated = (
            self._members_above(0)
            .withColumn("block", block_id)
            .withColumn("partner", F.explode(partner_ids))
        )
        return _assign_to_cells(
            replicated,
            F.least(block, partner),
            F.greatest(block, partner),
            block <= partner,
            block >= partner,
        )

    def _members_above(self, block_threshold: int) -> DataFrame:
        return self._summary.joined_to(self.members, "inner").filter(
            F.col("asking") > block_threshold
        )


def _is_outside_largest_group() -> Column:
    return F.col("group") != F.col("largest")


def _assign_to_cells(
    members: DataFrame, row: Column, column: Column, asks: Column, answers: Column
) -> DataFrame:
    tile_columns = {"row": row, "column": column, "asks": asks, "answers": answers}
    return members.withColumns(tile_columns).select(
        "pivot", "bands", "node", "group", "n_shingles", *tile_columns
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links).withColumnRenamed("component", "group")


def _get_star_members(nodes: DataFrame, criterion: SimilarityCriterion) -> DataFrame:
    """Pair each ``node`` with each ``pivot`` of its shared buckets, listing the ``bands`` whose bucket has 3+ nodes."""
    band_bytes = criterion.band_width * hyperminhash.REGISTER_DTYPE.itemsize
    bands = range(hyperminhash.NUM_BUCKETS // criterion.band_width)
    bucket_keys = F.array(
        *(
            F.xxhash64(
                F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
            )
            for band in bands
        )
    )
    banded = nodes.select(
        "node", "n_shingles", F.posexplode(bucket_keys).alias("band", "bucket")
    )
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    collisions = GroupSummary(buckets, ["bucket"], "members").joined_to(banded, "inner")
    # Use the best-connected node as the pivot: an original text matches most of its edited copies in most bands.
    collisions = materialize(
        collisions.withColumn("ties", F.sum("members").over(Window.partitionBy("node")))
    )
    pivot = F.max(F.struct("ties", "node"))["node"]
    pivots = GroupSummary(
        collisions.groupBy("bucket").agg(pivot.alias("pivot"), F.count("*").alias("n")),
        ["bucket"],
        "n",
    )
    members = pivots.joined_to(collisions, "inner").groupBy(
        "node", "n_shingles", "pivot"
    )
    return materialize(
        members.agg(
            F.collect_list(F.when(F.col("members") > 2, F.col("band"))).alias("bands")
        )
    )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, criterion: SimilarityCriterion
) -> DataFrame:
    """Compute the ``shingles`` of each ``node``. Recomputing them for a few nodes is cheaper than storing them for all."""
    representatives = GroupSummary(
        nodes.select("first.*", "node", "rows"), DOC_KEY_COLUMNS, "rows"
    )
    texts = (
        representatives.joined_to(docs.select(*document_key(), "text"), "inner")
        .select("node", "text")
        .distinct()
    )
    shingles = map_text_batches(criterion.shingle_sets, "array<bigint>", "text")
    return materialize(texts.select("node", shingles.alias("shingles")))


def _verify_candidate_pairs(
    pairs: DataFrame,
    nodes: DataFrame,
    shingle_sets: DataFrame,
    criterion: SimilarityCriterion,
) -> DataFrame:
    """Return the linked (``node``, ``pivot``) pairs. Shingles are joined only for pairs that pass the sketch estimate."""

    def enrich_pairs(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
        attributes = attributes.select("node", F.struct("*").alias("own"))
        pivot_counts = pairs.groupBy(F.col("pivot").alias("node")).agg(
            F.count("*").alias("uses")
        )
        pivots = attributes.join(pivot_counts, "node").withColumnsRenamed(
            {"node": "pivot", "own": "other"}
        )
        return GroupSummary(pivots, ["pivot"], "uses").joined_to(
            pairs.join(attributes, "node"), "inner"
        )

    is_plausible = F.arrow_udf(
        lambda *columns: criterion.are_plausible(*columns), "boolean"
    )
    is_linked = F.arrow_udf(lambda *columns: criterion.are_linked(*columns), "boolean")
    pairs = enrich_pairs(pairs, nodes.select("node", "registers", "n_shingles"))
    pairs = pairs.filter(
        is_plausible(
            "own.registers", "other.registers", "own.n_shingles", "other.n_shingles"
        )
    )
    pairs = enrich_pairs(
        materialize(pairs.select("node", "pivot")), shingle_sets
    ).filter(is_linked("own.shingles", "other.shingles"))
    return pairs.select(F.col("pivot").alias("source"), F.col("node").alias("target"))
