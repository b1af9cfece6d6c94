"""Tests for recovery from executor loss and for running the jobs from the CLI."""

import pytest

from quayline import cli
from quayline.catalog import discover_jobs
from quayline.llm import jobs
from tests.llm.corpus import random_text, write_corpus
from tests.support import assert_same_rows, sorted_rows
from tests.test_lost_work import simulate_executor_loss


@pytest.fixture
def corpus_dir(tmp_path):
    texts = [
        random_text(1, 90),
        random_text(1, 90),
        f"{random_text(1, 90)}\nmore",
        random_text(2, 90),
    ]
    documents = [(doc_id, text, "x", None, None) for doc_id, text in enumerate(texts)]
    return write_corpus(
        tmp_path,
        documents=documents,
        pages=[(doc_id, "u", text) for doc_id, text in enumerate(texts)],
    )


@pytest.mark.parametrize(
    "name",
    ["near_duplicates", "deduplicated_lines", "fluency_scores", "archive_round_trip"],
)
def test_multi_step_job_result_survives_executor_loss(spark, corpus_dir, name):
    result_df = discover_jobs(jobs)[name](spark, corpus_dir)
    expected = sorted_rows(result_df)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)


def test_jobs_run_from_cli(spark, corpus_dir, root):
    assert len(discover_jobs(jobs)) == 10
    assert (
        cli.main(
            ["token_digests", "--data-dir", corpus_dir, "--result", root],
            discover_jobs(jobs),
        )
        == 0
    )
    assert spark.read.parquet(root).count() == 4
