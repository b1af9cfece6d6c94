"""Cluster near-duplicates: find candidates by HyperMinHash banding, filter by corrected estimates, then verify exactly.

Documents with identical shingle sets are merged into one node, map-side first, so exact duplicates add almost no cost.
``near_links`` then finds the connected components of these nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.batches import map_text_batches
from quayline.llm.identity import (
    DOC_KEY_COLUMNS,
    document_key,
    doc_id_from_key,
    pack_rows,
)
from quayline.llm.likeness import SKETCH_SCHEMA, SimilarityCriterion
from quayline.llm.near_links import find_linked_groups
from quayline.operators.joins import GroupSummary
from quayline.runtime.workspace import materialize


def near_duplicate_groups(
    docs: DataFrame, criterion: SimilarityCriterion = SimilarityCriterion()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals ``doc_id``.
    A null, empty or blank text has no shingles and no links. Rows are linked by text only, so duplicate rows get the
    same result, while rows that share only an id may differ. Null ids sort last. Other columns are ignored.
    """
    component_id = doc_id_from_key(F.coalesce("leader", F.struct(*DOC_KEY_COLUMNS)))
    groups = _with_representatives(docs, criterion).select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )
    return groups.withColumn("kept", F.equal_null("doc_id", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, criterion: SimilarityCriterion = SimilarityCriterion()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``near_duplicate_groups`` group, with all its columns.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept. Rows
    without words belong to no group and are all kept.
    """
    members = _with_representatives(docs, criterion).filter(F.col("leader").isNotNull())
    is_representative = F.struct(*DOC_KEY_COLUMNS) == F.col("leader")
    doc_summary = members.groupBy(
        *DOC_KEY_COLUMNS, is_representative.alias("leads")
    ).agg(F.count("*").alias("rows"))
    is_repeated = F.col("leads") & (F.col("rows") > 1)
    doc_summary = GroupSummary(
        doc_summary,
        DOC_KEY_COLUMNS,
        "rows",
        ~F.col("leads") | is_repeated,
        repeated=F.count_if(is_repeated),
    )
    flagged_docs = doc_summary.joined_to(pack_rows(docs))
    deduplicated = flagged_docs.filter(F.col("leads").isNull())
    if doc_summary.measured["repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged_docs.filter("leads").dropDuplicates(list(DOC_KEY_COLUMNS))
        )
    return deduplicated.select("row.*")


def _with_representatives(docs: DataFrame, criterion: SimilarityCriterion) -> DataFrame:
    """Return ``doc_id``, ``DOC_KEY_COLUMNS``, ``n_shingles`` and ``leader`` for each row.

    ``leader`` is the smallest document key in the row's group, or null if the text has no words.
    """
    sketch = map_text_batches(criterion.sketch, SKETCH_SCHEMA, "text")
    sketches = docs.select("doc_id", *document_key(), sketch.alias("sketch")).select(
        "doc_id", *DOC_KEY_COLUMNS, "sketch.*"
    )
    sketches = materialize(sketches)
    nodes = sketches.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "registers"
    )
    nodes = nodes.agg(
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"), F.count("*").alias("rows")
    )
    # Materialize so that the nondeterministic node ids are stable before they are referenced.
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    nodes_by_group = nodes.drop("registers").join(
        find_linked_groups(docs, nodes, criterion), "node", "left"
    )
    duplicate_nodes = nodes_by_group.filter(
        F.col("group").isNotNull() | (F.col("rows") > 1)
    )
    duplicate_nodes = materialize(
        duplicate_nodes.withColumn("group", F.coalesce("group", "node"))
    )
    representatives = duplicate_nodes.groupBy("group").agg(
        F.min("first").alias("leader"), F.count("*").alias("nodes")
    )
    digest_lookup = (
        GroupSummary(representatives, ["group"], "nodes")
        .joined_to(duplicate_nodes)
        .select("digest", "rows", "leader")
    )
    labeled_docs = GroupSummary(digest_lookup, ["digest"], "rows").joined_to(
        sketches.drop("registers")
    )
    representative = F.coalesce(
        "leader", F.when(F.col("n_shingles") > 0, F.struct(*DOC_KEY_COLUMNS))
    )
    return labeled_docs.select(
        "doc_id", *DOC_KEY_COLUMNS, "n_shingles", representative.alias("leader")
    )
