import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayline.llm import decontamination
from quayline.llm.decontamination import best_match, drop_contaminated, find_leaks
from quayline.llm.jobs import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    run_sql,
    replace_words,
)
from tests.support import frame, get_executed_plan, sorted_rows

BENCHMARK_ITEM = random_text(1, 20)


def reference_edit_distance(pattern, text):
    """Return the minimum substring edit distance and its earliest end position, using dynamic programming."""
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def items(spark, records):
    return frame(spark, records, "item_id bigint, text string")


def leaks(df):
    return {
        row.doc_id: [tuple(leak) for leak in row.leaks]
        for row in df.collect()
        if row.leaks
    }


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert best_match(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    "error_rate, block_bytes", [(0.0, 2**20), (0.2, 2**20), (0.35, 700)]
)
def test_find_leaks_matches_brute_force(spark, error_rate, block_bytes):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 90))) for _ in range(60)]
    benchmark_texts = [
        " ".join(rng.choices("abc", k=rng.randint(5, 16))) for _ in range(20)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(benchmark_texts):
            distance, end = reference_edit_distance(item.split(), text.split())
            if distance <= len(item.split()) * round(100 * error_rate) // 100:
                expected.setdefault(doc_id, []).append((item_id, distance, end))
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    benchmark_df = items(spark, list(enumerate(benchmark_texts)))
    assert (
        expected
        and leaks(
            find_leaks(docs_df, benchmark_df, error_rate, block_bytes=block_bytes)
        )
        == expected
    )


@settings(deadline=None)
@given(st.integers(0, 2**32))
def test_index_search_matches_reference_for_random_edits(seed):
    rng = random.Random(seed)
    item = random_text(seed, rng.randint(5, 80)).split()
    words = list(item)
    for _ in range(len(item) // 5 + rng.randint(0, 2)):
        position, (num_deleted, inserted) = rng.randrange(len(words)), rng.choice(
            [(1, []), (0, ["new"]), (1, ["new"])]
        )
        words[position : position + num_deleted] = inserted
    distance, end = reference_edit_distance(item, words)
    matches = decontamination._BenchmarkIndex([(1, " ".join(item))], 0.2, 5).search(
        pa.array([" ".join(words)])
    )
    assert [tuple(leak.values()) for leak in matches[0].as_py()] == [
        (1, distance, end)
    ] * (distance <= len(item) // 5)


def test_common_prefix_does_not_trigger_verification_of_every_item(monkeypatch):
    prefix = "which of the following statements is true about"
    verified_pairs = []
    benchmark_items = [
        (item_id, f"{prefix} {random_text(item_id, 32)}") for item_id in range(500)
    ]
    texts = [
        f"{random_text(seed, 50)} {prefix} {random_text(seed + 100, 50)}"
        for seed in range(1000, 1020)
    ]
    monkeypatch.setattr(
        decontamination,
        "best_match",
        lambda *pair: verified_pairs.append(pair) or best_match(*pair),
    )
    matches = decontamination._BenchmarkIndex(benchmark_items, 0.2, 5).search(
        pa.array([*texts, replace_words(benchmark_items[7][1], [12, 30])])
    )
    assert matches.to_pylist() == [
        *[[]] * 20,
        [{"item_id": 7, "distance": 2, "end_word": 40}],
    ]
    assert len(verified_pairs) <= 2


def test_matching_respects_max_edit_distance_and_ignores_formatting(spark):
    texts = [
        f"{random_text(2, 60_000)} {replace_words(BENCHMARK_ITEM, [1, 6, 11, 16])}",
        replace_words(BENCHMARK_ITEM, [1, 5, 9, 13, 17]),
        "“" + re.sub(" ", ",\n ", BENCHMARK_ITEM.upper()) + "”",
        "昨日は東京で雨が降りました",
    ]
    benchmark_df = items(spark, [(7, BENCHMARK_ITEM), (8, "東京で雪が降りました。")])
    result_df = find_leaks(
        make_documents_df(spark, list(enumerate(texts))), benchmark_df
    )
    assert leaks(result_df) == {0: [(7, 4, 60_020)], 2: [(7, 0, 20)], 3: [(8, 1, 13)]}


def test_item_does_not_match_across_document_boundaries(spark):
    halves = [
        (1, " ".join(BENCHMARK_ITEM.split()[:10])),
        (2, " ".join(BENCHMARK_ITEM.split()[10:])),
    ]
    assert (
        leaks(
            find_leaks(
                make_documents_df(spark, halves).coalesce(1),
                items(spark, [(1, BENCHMARK_ITEM)]),
            )
        )
        == {}
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    docs_df = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, BENCHMARK_ITEM),
            (9, BENCHMARK_ITEM),
            (9, BENCHMARK_ITEM),
        ],
    )
    docs_df = docs_df.withColumn("leaks", F.lit("own"))
    benchmark_df = items(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (2, None),
            (3, ""),
            (4, "x"),
        ],
    )
    result_df = find_leaks(docs_df, benchmark_df)
    assert result_df.columns == docs_df.columns and result_df.count() == docs_df.count()
    assert leaks(result_df) == dict.fromkeys([None, 9], [(None, 0, 20), (1, 0, 20)])
    assert sorted_rows(drop_contaminated(docs_df, benchmark_df)) == sorted_rows(
        (*record, "own") for record in enumerate(EDGE_CASE_TEXTS)
    )


def test_empty_tables(spark):
    assert sorted_rows(
        find_leaks(make_documents_df(spark, [(1, BENCHMARK_ITEM)]), items(spark, []))
    ) == [(1, BENCHMARK_ITEM, [])]
    assert (
        find_leaks(
            make_documents_df(spark, []), items(spark, [(1, BENCHMARK_ITEM)])
        ).count()
        == 0
    )


def test_job_finds_verbatim_leaks_in_sample_data_without_shuffle(spark, sample_dir):
    result_df = benchmark_leaks(spark, sample_dir)
    expected = run_sql(
        sample_dir,
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
    )
    assert len(expected) and sorted_rows(
        result_df.filter("contaminated").select("doc_id")
    ) == sorted_rows(expected)
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
