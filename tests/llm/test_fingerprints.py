import pytest
from pyspark.sql import functions as F

from quayline.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    estimate_distinct_count,
    merge,
    merge_sketches_by_key,
    estimate_jaccard,
    sketch,
)
from quayline.llm.jobs import document_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    make_documents_df,
    random_text,
)
from tests.support import frame, get_executed_plan, sorted_rows


def shingles(text):
    words = text.split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def collect_sketch_estimates(spark, pairs, size=128):
    sketches_df = frame(spark, pairs, "a string, b string").withColumns(
        {name: sketch(name, size) for name in "ab"}
    )
    estimate_cols = (
        estimate_jaccard("a", "b", size),
        estimate_containment("a", "b", size),
        estimate_distinct_count("a", size),
    )
    return sketches_df.select(*estimate_cols).collect()


def test_estimates_are_exact_below_sketch_size_and_approximate_above(spark):
    pairs = [
        (
            f"{random_text(1, n)} {random_text(2, n)}",
            f"{random_text(2, n)} {random_text(3, 2 * n)}",
        )
        for n in (10, 30, 500, 6000)
    ]
    for (a, b), estimates in zip(
        pairs, collect_sketch_estimates(spark, pairs, 256), strict=True
    ):
        a, b = shingles(a), shingles(b)
        tolerance = 1e-12 if len(a | b) < 256 else 0.12
        assert estimates[:2] == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a)), abs=tolerance
        )
        assert estimates[2] == pytest.approx(len(a), rel=2 * tolerance)


def test_long_text_sketch_contains_smallest_shingle_hashes(spark):
    words = random_text(4, 9000).split()
    shingle_sketches = evaluate_column(
        spark,
        [" ".join(words[start : start + 5]) for start in range(len(words) - 4)],
        sketch("text"),
    )
    assert evaluate_column(spark, [" ".join(words)], sketch("text", 9000)) == [
        sorted({value for (value,) in shingle_sketches})
    ]


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = random_text(5, 900).split()
    chunks = [" ".join(words[start : start + 304]) for start in range(0, 900, 300)]
    (full_sketch,) = evaluate_column(spark, [" ".join(words)], sketch("text"))
    first, second, third = (sketch(F.lit(chunk)) for chunk in chunks)
    assert (
        spark.range(1).select(merge(third, merge(first, second))).first()[0]
        == full_sketch
    )

    chunks_df = make_documents_df(
        spark, [*((1, chunk) for chunk in chunks * 3), (1, None), (None, None)]
    )
    merged_df = merge_sketches_by_key(
        chunks_df.select(F.col("doc_id").alias("hash"), sketch("text").alias("sketch")),
        ["hash"],
    )
    assert sorted_rows(merged_df) == [(1, full_sketch), (None, [])]
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_executed_plan(merged_df).splitlines()
    )


def test_edge_case_texts(spark):
    assert [
        len(hex_sketch) // 16
        for hex_sketch in evaluate_column(
            spark, EDGE_CASE_TEXTS, sketch_to_hex(sketch("text"))
        )
    ] == [0, 0, 0, 1, 1, 1, 1, 1]
    pairs = [
        (None, ""),
        ("", "a"),
        ("a", None),
        ("Two  words", "two\nWORDS "),
        ("a b", "b a"),
        ("x " * 999, "x " * 5),
    ]
    expected = [(1, 1, 0), (0, 1, 0), (0, 0, 1), (1, 1, 1), (0, 0, 1), (1, 1, 1)]
    assert list(map(tuple, collect_sketch_estimates(spark, pairs))) == expected
    assert collect_sketch_estimates(spark, []) == []


def test_estimates_are_null_for_null_sketches(spark):
    null_sketch = F.lit(None).cast("array<bigint>")
    valid_sketch = sketch(F.lit("a"))
    estimate_cols = (
        estimate_jaccard(null_sketch, valid_sketch),
        estimate_containment(null_sketch, valid_sketch),
        estimate_containment(valid_sketch, null_sketch),
        estimate_distinct_count(null_sketch),
    )
    assert sorted_rows(spark.range(1).select(*estimate_cols)) == [(None,) * 4]


def test_job_runs_in_single_pass_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = document_fingerprints(spark, sample_dir)
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    assert (
        get_executed_plan(result_df).count("split(") == 1
        and result_df.filter("shingles >= size(sketch) * 0.7").count() == 1000
    )
