import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayline.llm import hyperminhash, near_links
from quayline.llm.jobs import near_duplicates
from quayline.llm.likeness import SimilarityCriterion
from quayline.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from quayline.llm.plain_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    run_sql,
    replace_words,
)
from tests.support import assert_same_rows, sorted_rows

TEXT = random_text(1, 150)


def reference_near_dedup(texts, shingle_size, threshold_percent):
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        for words in map(str.split, texts)
    ]
    groups = list(range(len(texts)))
    for left, right in combinations(groups, 2):
        if 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= threshold_percent * len(shingle_sets[left] | shingle_sets[right]):
            groups_to_merge = groups[left], groups[right]
            groups = [
                min(groups_to_merge) if group in groups_to_merge else group
                for group in groups
            ]
    return sorted_rows(
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    )


def sketch_pairs(num_pairs, num_shared, num_exclusive):
    hashes = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, num_shared + 2 * num_exclusive), dtype=np.uint64
    )
    sizes = np.full(num_pairs, num_shared + num_exclusive)
    left = hashes[:, : num_shared + num_exclusive].ravel()
    right = hashes[:, num_exclusive:].ravel()
    return (
        hyperminhash.build_sketches(left, sizes),
        hyperminhash.build_sketches(right, sizes),
        sizes,
        sizes,
    )


@pytest.mark.parametrize("shared, own", [(8, 1), (160, 20), (4000, 500), (100, 450)])
def test_estimates_and_register_match_rate_approximate_jaccard_similarity(shared, own):
    left, right, *sizes = sketch_pairs(300, shared, own)
    similarity = shared / (shared + 2 * own)
    estimates, used_registers = hyperminhash.estimate_jaccard(left, right, *sizes)
    assert [estimates.mean(), (left == right).mean()] == pytest.approx(
        [similarity] * 2, abs=0.01
    )
    assert (
        hyperminhash.may_reach_threshold(estimates, used_registers, 0.8, 5e-6).tolist()
        == [similarity >= 0.8] * 300
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right, *sizes = sketch_pairs(6000, 0, 600)
    collisions = ((left == right) & (left < 2**15)).sum()
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(*sizes).sum(), rel=0.2
    )


def test_job_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        near_duplicates(spark, sample_dir), run_sql(sample_dir, NEAR_DUPLICATE_GROUPS)
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_near_threshold_groups_match_brute_force(spark, request, monkeypatch, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(near_links, "BLOCK_SHINGLES", 16_000)
    rng = random.Random(5)
    variants = [
        replace_words(TEXT, rng.sample(range(0, 150, 3), rng.randint(2, 7)))
        for _ in range(150)
    ]
    edit_chain = [
        replace_words(random_text(2, 150), list(range(0, 9 * step, 3)))
        for step in range(12)
    ]
    shared_passage_texts = [
        f"{random_text(3, 90)} {random_text(100 + seed, 25)}" for seed in range(120)
    ]
    texts = [
        *variants,
        *edit_chain,
        *shared_passage_texts,
        shared_passage_texts[-1] + " more",
        *[variants[-1]] * 30,
    ]
    expected = reference_near_dedup(texts, 3, 85)
    assert (
        sorted_rows(
            near_duplicate_groups(
                make_documents_df(spark, list(enumerate(texts))),
                SimilarityCriterion(3, 0.85),
            )
        )
        == expected
    )
    assert 130 < sum(row[3] for row in expected) < 250


def test_large_non_star_groups_and_shared_passages_need_few_tiles(spark, monkeypatch):
    tiles_per_member = []
    original_all_tiles = near_links._StarSearchState.all_tiles

    def spy_all_tiles(state):
        tiles_per_member.append(
            original_all_tiles(state).count() / state.members.count()
        )
        return original_all_tiles(state)

    monkeypatch.setattr(near_links._StarSearchState, "all_tiles", spy_all_tiles)
    monkeypatch.setattr(near_links, "BLOCK_SHINGLES", 60_000)
    # Each variant applies five of twelve possible edits, so it directly matches fewer than a third of the others.
    variants = [
        replace_words(TEXT, positions)
        for positions in combinations(range(6, 150, 12), 5)
    ]
    shared_passage_texts = [
        f"{random_text(3, 90)} {random_text(100 + seed, 20)}" for seed in range(800)
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, list(enumerate(variants + shared_passage_texts))),
        SimilarityCriterion(3, 0.85),
    )
    assert groups_df.filter("kept").count() == 1 + 800 and groups_df.filter(
        "component_id = 0"
    ).count() == len(variants)
    assert tiles_per_member[0] < 1


def test_similarity_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    words = TEXT.split()
    texts = [
        " ".join(words[:22]),
        " ".join(words[:19]),
        " ".join(words[50:72]),
        " ".join(words[50:68]),
    ]
    texts += ["A b", "a\tB ", "b a", "É", "é", "a\xa0b"]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, list(enumerate(texts))), SimilarityCriterion(3, 0.85)
    )
    assert [row[2] for row in sorted(sorted_rows(groups_df))] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
    ]


EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(2**63 - 1, ""), (None, None), (None, TEXT)],
    *[(12, TEXT + " x"), (12, TEXT + " x"), (13, "y"), (13, "z")],
]


def test_edge_case_rows(spark):
    groups_df = near_duplicate_groups(
        make_documents_df(spark, EDGE_CASE_ROWS).withColumn("digest", F.lit(1))
    )
    singleton_rows = [
        (doc_id, int(doc_id > 2), doc_id, True)
        for doc_id in range(len(EDGE_CASE_TEXTS))
    ]
    other_rows = [
        (2**63 - 1, 0, 2**63 - 1, True),
        (None, 0, None, True),
        (None, 146, 12, False),
    ]
    other_rows += [(12, 147, 12, True), (13, 1, 13, True)] * 2
    assert sorted_rows(groups_df) == sorted_rows([*singleton_rows, *other_rows])


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(
    spark, as_if_large
):
    long_text = random_text(7, 100_000)
    colliding_cols = ["row", "owner", "leads", "rows"]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (14, long_text), (15, f"new start {long_text}")]
    )
    docs_df = docs_df.withColumns(dict.fromkeys(colliding_cols, F.lit(7)))
    docs_df = docs_df.withColumn("tags", F.create_map(F.lit(1), F.lit(2)))
    expected = {*EDGE_CASE_ROWS, (14, long_text)} - {(None, TEXT)}
    assert sorted_rows(drop_near_duplicates(docs_df)) == sorted_rows(
        (*record, 7, 7, 7, 7, [(1, 2)]) for record in expected
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
