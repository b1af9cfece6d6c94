"""Jobs that apply the operators to the corpus tables.

Jobs that train a model hold out one fold of the ids and flag it as ``held_out``, so the output can be evaluated.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.errors import StorageError
from quayline.llm import fingerprints
from quayline.llm.bpe import BytePairCodec
from quayline.llm.decontamination import ERROR_RATE, find_leaks
from quayline.llm.examples import MAX_EXAMPLES, in_fold, sample_labelled_examples
from quayline.llm.language_id import fit_language_identifier
from quayline.llm.language_model import fit_language_model
from quayline.llm.likeness import SimilarityCriterion
from quayline.llm.line_dedup import MIN_CHARS, MIN_LINES, dedup_lines
from quayline.llm.near_dedup import near_duplicate_groups
from quayline.llm.quality import fit_quality_model
from quayline.llm.tables import read_corpus_table
from quayline.llm.toxicity import ToxicityModel, fit_toxicity_model
from quayline.llm.warc_reader import read_warc, resolve_revisits
from quayline.llm.warc_writer import PAGE_ID_FIELD, write_warc
from quayline.runtime.workspace import materialize, new_folder_path

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Each pair is (number of folds, held-out fold).
QUALITY_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)
LANGUAGE_FOLD = (4, 2)
FLUENCY_FOLD = (7, 2)


def benchmark_leaks(
    spark: SparkSession, data_dir: str, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Flag documents that contain exact or approximate matches of benchmark items, and list the matches."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    leaks_df = find_leaks(docs.select("doc_id", "text"), benchmark, error_rate)
    return leaks_df.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.7,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Score each document with a quality model trained on at most max_examples labelled documents."""
    model = fit_quality_model(
        _load_training_examples(spark, data_dir, "quality", QUALITY_FOLD, max_examples)
    )
    return _predictions(spark, data_dir, model.score("text"), QUALITY_FOLD, threshold)


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Score each document with a toxicity model trained on at most max_examples labelled documents."""
    model = train_toxicity_model(spark, data_dir, max_examples)
    return _predictions(spark, data_dir, model.score("text"), TOXICITY_FOLD, threshold)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's bottom-k sketch and estimated number of distinct shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sketches_df = docs.select("doc_id", fingerprints.sketch("text").alias("sketch"))
    return sketches_df.withColumn(
        "shingles", fingerprints.estimate_distinct_count("sketch")
    )


def token_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests for comparison with another tokenizer.

    ids_sha256 hashes the space-separated decimal token ids, and decoded_sha256 hashes the decoded bytes.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    codec = load_codec(ranks_path)
    return docs.select("doc_id", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and summarize each page's record.

    The size and digest describe the payload as read; for a revisit, they come from the referenced response. Without
    archive_dir this is a trial run, and the archives are written to the shared working directory.
    """
    archive_dir = archive_dir or new_folder_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records_df = read_warc(spark, archive_dir).select(
        *("record_type", "record_id", "refers_to"),
        F.col("fields")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    return resolve_revisits(
        materialize(records_df), "page_id", "payload_bytes", "payload_digest"
    ).select(
        *(
            "page_id",
            "original.payload_bytes",
            "original.payload_digest",
            "record_type",
        ),
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Remove duplicate runs of lines from the documents, keeping the first occurrence."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_lines,
        min_chars,
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, and with a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~in_fold(*FLUENCY_FOLD)))
    return model.score(docs).select(
        "doc_id",
        in_fold(*FLUENCY_FOLD).alias("held_out"),
        *("n_tokens", "n_known"),
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, similarity: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents and keep the first of each group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityCriterion(shingle_words, similarity),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and flag ambiguous predictions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    identifier = fit_language_identifier(docs.filter(~in_fold(*LANGUAGE_FOLD)))
    predictions_df = docs.select(
        "doc_id",
        in_fold(*LANGUAGE_FOLD).alias("held_out"),
        identifier.predict("text").alias("it"),
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        F.col("it.lang").alias("lang_pred"),
        "it.score",
        "it.ambiguous",
    )


def train_toxicity_model(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    return fit_toxicity_model(
        _load_training_examples(spark, data_dir, "toxic", TOXICITY_FOLD, max_examples)
    )


def load_codec(ranks_path: str | None = None) -> BytePairCodec:
    """Load a BPE codec from a ranks file, defaulting to ``RANKS_FILE`` under TOKENIZER_DIR."""
    if ranks_path is None and "TOKENIZER_DIR" not in os.environ:
        raise StorageError(
            f"Give the path of a ranks file, or set TOKENIZER_DIR to the folder of {RANKS_FILE}."
        )
    return BytePairCodec.from_file(
        ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def _load_training_examples(
    spark: SparkSession,
    data_dir: str,
    label: str,
    fold: tuple[int, int],
    max_examples: int,
) -> DataFrame:
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return sample_labelled_examples(
        docs, labels.filter(~in_fold(*fold)), label, max_examples
    )


def _predictions(
    spark: SparkSession,
    data_dir: str,
    score: Column,
    fold: tuple[int, int],
    threshold: float,
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = docs.select(
        "doc_id", in_fold(*fold).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
