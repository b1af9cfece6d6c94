import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, replace_words, write_corpus
from tests.support import sorted_rows

# Synthetic stand-in for a toxic word.
TOXIC_WORD = "zwyxquack"
ITEM = random_text(900, 30)
FOOTER = random_text(901, 60)
CLEAN, TOXIC = range(60), range(60, 90)
COPY, WITH_FOOTER, NEAR_COPY, LEAK = range(100, 104)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, root):
    texts = {
        **{doc_id: random_text(doc_id, 200) for doc_id in CLEAN},
        **{doc_id: f"{random_text(doc_id, 50)} {TOXIC_WORD}" for doc_id in TOXIC},
        **dict(enumerate(EDGE_CASE_TEXTS, 200)),
        0: f"{random_text(0, 200)}\n{FOOTER}",
        COPY: random_text(1, 200),
        WITH_FOOTER: f"own words\n{FOOTER}",
        NEAR_COPY: replace_words(random_text(2, 200), [100]),
        LEAK: f"{random_text(902, 50)} {replace_words(ITEM, [9])}",
        None: "no id",
    }
    records = [
        (doc_id, text, None, "source", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC]]
    data_dir = write_corpus(
        tmp_path, documents=[*records, records[5]], labels=labels, benchmark=[(1, ITEM)]
    )
    table = pq.read_table(tmp_path / "documents.parquet")
    for name in ("score", "leaks", "row", "token_ids"):
        table = table.append_column(name, table["source"])
    pq.write_table(table, tmp_path / "documents.parquet")

    tokens_df = corpus_pipeline.run(spark, data_dir, root)
    remaining_ids = set(texts)
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, [COPY], [NEAR_COPY], [LEAK]], strict=False
    ):
        stage_df = spark.read.parquet(f"{root}/{name}.parquet")
        remaining_ids -= set(removed_ids)
        assert (
            stage_df.columns == table.column_names
            and {row.doc_id for row in stage_df.collect()} == remaining_ids
        )
    texts[WITH_FOOTER] = "own words"
    assert sorted_rows(stage_df.select("doc_id", "text")) == sorted_rows(
        (doc_id, texts[doc_id]) for doc_id in remaining_ids
    )
    assert stage_df.filter(~F.equal_null("n_chars", F.length("text"))).count() == 0
    assert sorted_rows(tokens_df.select("doc_id", "round_trip")) == sorted_rows(
        (doc_id, True) for doc_id in remaining_ids
    )


def test_empty_tables(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        tokens_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
        and tokens_df.count() == 0
    )
