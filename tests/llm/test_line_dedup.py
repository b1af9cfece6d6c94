import random
from itertools import accumulate
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from quayline.llm.jobs import deduplicated_lines
from quayline.llm.line_dedup import dedup_lines, drop_repeated_lines, find_repeated_runs
from quayline.llm.suffix_array import SuffixArray
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text, run_sql
from tests.support import frame, get_executed_plan, sorted_rows

LONG = random_text(1, 20)
OTHER = random_text(2, 20)


def reference_line_dedup(records, min_lines=1, min_chars=50):
    """Deduplicate lines sequentially, tracking the first occurrence of each minimal run that meets both thresholds."""
    first_occurrences, results = {}, []
    for doc_id, text in sorted(records):
        lines = text.split("\n")
        line_numbers = [number for number, line in enumerate(lines) if line.strip()]
        nonblank_lines, removed_indices = (
            tuple(lines[number].strip() for number in line_numbers),
            set(),
        )
        for start in range(len(nonblank_lines)):
            cumulative_sizes = enumerate(
                accumulate(map(len, nonblank_lines[start:])), 1
            )
            if run_length := next(
                (
                    count
                    for count, chars in cumulative_sizes
                    if count >= min_lines and chars >= min_chars
                ),
                0,
            ):
                if source := first_occurrences.get(
                    nonblank_lines[start : start + run_length]
                ):
                    removed_indices.update(
                        range(
                            line_numbers[start],
                            line_numbers[
                                start
                                + len(commonprefix([source, nonblank_lines[start:]]))
                                - 1
                            ]
                            + 1,
                        )
                    )
                first_occurrences.setdefault(
                    nonblank_lines[start : start + run_length], nonblank_lines[start:]
                )
        retained_lines = [
            line for number, line in enumerate(lines) if number not in removed_indices
        ]
        results.append((doc_id, "\n".join(retained_lines), len(removed_indices)))
    return sorted_rows(results)


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(1)
    prefix = "".join(rng.choices("ab", k=53))
    strings = ["a" * 70, "ab" * 8, prefix, prefix, prefix + "c", prefix[:16]]
    strings += ["".join(rng.choices("abc", k=n)) for n in range(1, 12)]
    symbols = sorted("".join(strings))
    records = [
        (
            string_id,
            0,
            position,
            len(string),
            len(string) - position,
            symbols.index(symbol),
        )
        for string_id, string in enumerate(strings)
        for position, symbol in enumerate(string)
    ]
    schema = "owner bigint, variant bigint, position int, length bigint, remaining int, rank bigint"
    suffix_array = SuffixArray(frame(spark, records, schema), len(records))

    suffixes = sorted(
        strings[string_id][position:] for string_id, _, position, *_ in records
    )
    expected_ranks = [
        (string_id, position, suffixes.index(strings[string_id][position:]))
        for string_id, _, position, *_ in records
    ]
    assert sorted_rows(
        suffix_array.suffixes.select("owner", "position", "rank")
    ) == sorted_rows(expected_ranks)
    distinct_suffixes = sorted(set(suffixes))
    expected_entries = [
        (
            suffixes.index(suffix),
            suffixes.count(suffix),
            len(commonprefix([prev_suffix, suffix])),
        )
        for prev_suffix, suffix in zip(
            ["", *distinct_suffixes], distinct_suffixes, strict=False
        )
    ]
    assert sorted_rows(
        suffix_array.entries().select("rank", "copies", "lcp")
    ) == sorted_rows(expected_entries)


@pytest.mark.parametrize(
    "min_lines, min_chars, is_large", [(1, 9, False), (3, 1, True)]
)
def test_dedup_lines_matches_sequential_reference(
    spark, request, min_lines, min_chars, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(min_lines)
    lines = ["a", "bb", " bb\r", "ccc", "a long line", "", " "]
    texts = [
        "\n".join(rng.choice([*lines, f"once {rng.random()}"]) for _ in range(n % 26))
        for n in range(80)
    ]
    records = list(
        enumerate([*texts, *texts[:5], *[texts[7]] * 40, f"{texts[9]}\nmore"])
    )
    docs_df = make_documents_df(spark, records[::-1]).selectExpr(
        "*", "map(1, doc_id) AS tags", "parse_json('{}') AS details"
    )
    result_df = dedup_lines(docs_df, min_lines, min_chars).selectExpr(
        "tags[1]", "text", "removed_lines"
    )
    assert sorted_rows(result_df) == reference_line_dedup(records, min_lines, min_chars)


def test_job_matches_reference_on_sample_data_without_python_udfs(spark, sample_dir):
    result_df = deduplicated_lines(spark, sample_dir)
    assert sorted_rows(result_df) == reference_line_dedup(
        sorted_rows(run_sql(sample_dir, "SELECT doc_id, text FROM documents"))
    )
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_repeated_runs_are_maximal_and_reference_their_source(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, f"own\n{LONG}\n}}\n{OTHER}"),
            (2, f"{LONG}\n\n}}\n{OTHER}\nnew\n}}"),
            (None, OTHER),
        ],
    )
    assert sorted_rows(find_repeated_runs(docs_df)) == sorted_rows(
        [(2, 1, 4, 1, 2), (None, 1, 1, 1, 4)]
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    duplicate_rows = [(20, f"{LONG}\n{LONG}")] * 2
    null_id_row = (None, f" {LONG}\n")
    shared_id_rows = [(21, OTHER), (21, f"{OTHER} ")]
    colliding_cols = [
        "row",
        "owner",
        "variant",
        "gaps",
        "last",
        "rows",
        "removed",
        "a.b",
    ]
    docs_df = make_documents_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *duplicate_rows, null_id_row, *shared_id_rows],
    )
    docs_df = docs_df.withColumns(dict.fromkeys(colliding_cols, F.lit(7)))
    result_df = drop_repeated_lines(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [*enumerate(EDGE_CASE_TEXTS), (20, LONG), (20, LONG), (21, OTHER)]
    trimmed_df = result_df.withColumn(
        "text", F.when(F.col("doc_id") == 21, F.trim("text")).otherwise(F.col("text"))
    )
    assert sorted_rows(trimmed_df) == sorted_rows(
        (*record, *[7] * len(colliding_cols)) for record in expected
    )


def test_empty_input(spark):
    result_df = dedup_lines(
        make_documents_df(spark, []).withColumn("removed_lines", F.lit("own"))
    )
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("text", "string"),
        ("removed_lines", "bigint"),
    ]
    assert result_df.count() == 0
