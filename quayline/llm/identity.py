"""Composite keys for documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY_COLUMNS = ("owner", "variant")

_LEAST, _GREATEST = -(2**63), 2**63 - 1


def document_key() -> list[Column]:
    """Build the ``DOC_KEY_COLUMNS``, which are never null and sort in integer id order, with null ids last.

    Rows with the same id and text are the same document. Rows that share only the id are distinguished by a
    hash of the text. That hash is negative unless the id is null.
    """
    doc_id = F.col("doc_id").cast("bigint")
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1) + F.when(
        doc_id.isNull(), 0
    ).otherwise(_LEAST)
    return [
        F.coalesce(doc_id, F.lit(_GREATEST)).alias("owner"),
        text_hash.alias("variant"),
    ]


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a struct containing the ``DOC_KEY_COLUMNS``."""
    return F.when(key["variant"] < 0, key["owner"])


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return the ``DOC_KEY_COLUMNS``, with all input columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))
