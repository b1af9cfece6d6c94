"""Deduplicate repeated runs of lines, keeping the first occurrence, using only built-in Spark functions.

Each document is encoded as a sequence of line ids. A unique line cannot be part of a repeat, so only the segments
between unique lines go into a suffix array. Its LCP intervals give each repeated run's first occurrence and length.

Lines are split on LF, trimmed and compared by a 128-bit hash. Blank lines are ignored and do not interrupt a run.
A run qualifies if it has at least ``min_lines`` lines and ``min_chars`` characters. If the shortest qualifying run
starting at a line occurred earlier, in the same or another document, it is extended as far as it matches its first
occurrence and then removed. Short lines such as "}" or "Reply" are therefore removed only as part of a longer repeat,
and the first occurrence of every line is kept.

Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text. Rows with the same id and text
are treated as one document and get the same result. Null, empty and blank texts are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.llm.identity import (
    DOC_KEY_COLUMNS,
    document_key,
    doc_id_from_key,
    pack_rows,
)
from quayline.llm.suffix_array import SuffixArray, with_running_aggregate
from quayline.operators.joins import GroupSummary
from quayline.runtime.workspace import materialize

MIN_LINES = 1
MIN_CHARS = 50

_WHITE_SPACE = " \t\v\f\r"
_LINE_ID_COLUMNS = ("high", "low")
# Running counts over line ids are computed in blocks that share this many leading bits.
_BLOCK_BITS = 16


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return the runs that ``dedup_lines`` removes, as ``doc_id`` and 1-based ``first_line`` and ``last_line``.

    ``source_doc_id`` and ``source_line`` locate the first occurrence. Runs may overlap, but none contains another.
    """
    return _find_maximal_runs(docs, min_lines, min_chars).select(
        doc_id_from_key(F.struct(*DOC_KEY_COLUMNS)).alias("doc_id"),
        "first_line",
        "last_line",
        doc_id_from_key(F.col("source")).alias("source_doc_id"),
        F.col("source.number").alias("source_line"),
    )


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove repeated runs from ``text`` and add a ``removed_lines`` count, preserving all rows and columns.

    An existing ``removed_lines`` column is overwritten. A fully duplicated document is left with a blank text.
    """
    cleaned = _remove_repeated_runs(docs, min_lines, min_chars)
    return cleaned.select(
        F.col("row").withField("removed_lines", F.col("removed")).alias("row")
    ).select("row.*")


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but keep the input schema and drop documents whose lines were all removed."""
    should_keep = (F.col("removed") == 0) | F.col("row.text").rlike(
        f"[^\n{_WHITE_SPACE}]"
    )
    return (
        _remove_repeated_runs(docs, min_lines, min_chars)
        .filter(should_keep)
        .select("row.*")
    )


def _remove_repeated_runs(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return each ``row`` with its deduplicated text and the number of lines ``removed``."""
    runs = _find_maximal_runs(docs, min_lines, min_chars)
    # Keep the lines between each run and the end of the previous one, plus those after the last run.
    gap_start = (
        F.lag("last_line", 1, 0).over(
            Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("first_line")
        )
        + 1
    )
    gap = F.struct(
        gap_start.alias("start"),
        F.greatest(F.col("first_line") - gap_start, F.lit(0)).alias("lines"),
    )
    gaps_by_doc = runs.withColumn("gap", gap).groupBy(*DOC_KEY_COLUMNS)
    gaps_by_doc = gaps_by_doc.agg(
        F.sort_array(F.collect_list("gap")).alias("gaps"),
        F.max("last_line").alias("last"),
        F.max("rows").alias("rows"),
    )
    docs_with_gaps = GroupSummary(gaps_by_doc, DOC_KEY_COLUMNS, "rows").joined_to(
        pack_rows(docs)
    )

    def rebuild_text(lines: Column) -> Column:
        gap_lines = F.flatten(
            F.transform("gaps", lambda gap: F.slice(lines, gap["start"], gap["lines"]))
        )
        retained_lines = F.concat(
            gap_lines, F.slice(lines, F.col("last") + 1, F.size(lines))
        )
        return F.array_join(retained_lines, "\n")

    # Wrapping in a single-element array makes Spark split the text once rather than once per gap.
    text = F.when(
        F.col("gaps").isNotNull(),
        F.transform(F.array(F.split("row.text", "\n")), rebuild_text)[0],
    )
    removed_count = F.aggregate(
        "gaps", F.col("last"), lambda acc, gap: acc - gap["lines"]
    )
    row = F.col("row").withField("text", text.otherwise(F.col("row.text")))
    return docs_with_gaps.select(
        row.alias("row"), F.zeroifnull(removed_count).cast("bigint").alias("removed")
    )


def _find_maximal_runs(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be at least 1.")
    lines = materialize(_explode_lines(docs))
    counts = lines.groupBy(*_LINE_ID_COLUMNS).agg(F.count("*").alias("uses"))
    repeated_lines = GroupSummary(
        counts.filter(F.col("uses") > 1), _LINE_ID_COLUMNS, "uses"
    ).joined_to(lines, "inner")
    # Collapsing duplicate rows may leave a line with only one occurrence, which is harmless.
    repeated_lines = materialize(
        repeated_lines.groupBy(*lines.columns).agg(F.count("*").alias("rows"))
    )

    counts = repeated_lines.groupBy(*_LINE_ID_COLUMNS).agg(F.count("*").alias("uses"))
    counts = with_running_aggregate(
        counts, [], F.shiftright("high", 64 - _BLOCK_BITS), _LINE_ID_COLUMNS, "uses"
    )
    ranks = GroupSummary(
        counts.withColumn("rank", F.col("running") - F.col("uses")).drop("running"),
        _LINE_ID_COLUMNS,
        "uses",
    )
    symbols = _with_run_lengths(
        ranks.joined_to(repeated_lines, "inner").drop(*_LINE_ID_COLUMNS, "uses"),
        min_lines,
        min_chars,
    )
    suffix_array = SuffixArray(symbols, ranks.measured["all_rows"])

    duplicates = suffix_array.later_copies("needed", "number").withColumn(
        "end", F.col("position") + F.col("matched") - 1
    )
    preceding_window = (
        Window.partitionBy(*DOC_KEY_COLUMNS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    duplicates = duplicates.withColumn("covered", F.max("end").over(preceding_window))
    maximal_runs = duplicates.filter(
        F.col("covered").isNull() | (F.col("end") > F.col("covered"))
    )
    end_lines = repeated_lines.select(
        *DOC_KEY_COLUMNS,
        F.col("position").cast("bigint").alias("end"),
        F.col("number").alias("last_line"),
    )
    return maximal_runs.select(
        *DOC_KEY_COLUMNS, "end", "rows", "source", F.col("number").alias("first_line")
    ).join(end_lines, [*DOC_KEY_COLUMNS, "end"])


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return non-blank lines with ``position`` (excluding blanks), original line ``number``, ``chars`` and line id."""

    def to_line_struct(line: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("number"),
            F.btrim(line, F.lit(_WHITE_SPACE)).alias("content"),
        )

    non_blank_lines = F.filter(
        F.transform(F.split("text", "\n"), to_line_struct),
        lambda line: line["content"] != "",
    )
    lines = docs.select(*document_key(), "text").select(
        *DOC_KEY_COLUMNS, F.posexplode(non_blank_lines).alias("position", "line")
    )
    hash_columns = (
        F.xxhash64(F.lit(name), "line.content").alias(name) for name in _LINE_ID_COLUMNS
    )
    return lines.select(
        *DOC_KEY_COLUMNS,
        "position",
        "line.number",
        F.length("line.content").alias("chars"),
        *hash_columns,
    )


def _with_run_lengths(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Add the ``length`` of each line's contiguous segment, the lines ``remaining`` in it, and ``needed``.

    ``needed`` is the line count of the shortest qualifying run starting at the line, or null if the segment ends first.
    """
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("position")
    lines = lines.withColumns(
        {
            "stretch": F.col("position") - F.row_number().over(doc_window),
            "offset": F.sum("chars").over(doc_window) - F.col("chars"),
        }
    )
    segment_window = Window.partitionBy(*DOC_KEY_COLUMNS, "stretch").orderBy("offset")
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_lines = (
        F.max("position").over(full_segment_window) - F.col("position") + 1
    )
    remaining_chars = F.max(F.col("offset") + F.col("chars")).over(
        full_segment_window
    ) - F.col("offset")
    required_lines = F.greatest(
        F.count("*").over(segment_window.rangeBetween(0, min_chars - 1)),
        F.lit(min_lines),
    )
    length_columns = {
        "length": F.count("*").over(full_segment_window),
        "remaining": remaining_lines,
        "needed": F.when(
            (remaining_chars >= min_chars) & (remaining_lines >= min_lines),
            required_lines,
        ),
    }
    return lines.withColumns(length_columns).drop("stretch", "offset", "chars")
