import base64
import hashlib
import os
import random
import tracemalloc
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from quayline.llm.bpe import SPLIT_PATTERN, BytePairCodec
from quayline.llm.jobs import RANKS_FILE, token_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column, random_text
from tests.support import sorted_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_public_ranks(filename):
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode_with_tiktoken(ranks, texts):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    fragments = [
        *"the'sll  \n\t\r\x0b\x1c\x85\xa0 　.!-=01²½éßя漢😀́",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *("".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(400)),
        *(
            unit * count
            for unit in ("a", " ", "the", "=", "\n", "01", "😀")
            for count in (2, 3, 7, 1001)
        ),
        random_text(2, 200_000),
    ]
    codec = BytePairCodec.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ids = codec.encode("text")
    actual = evaluate_column(
        spark, texts, F.struct(ids.alias("ids"), codec.decode(ids).alias("decoded"))
    )
    assert [row.ids for row in actual] == encode_with_tiktoken(
        load_public_ranks(name), texts
    )
    assert [bytes(row.decoded).decode() for row in actual] == [
        text or "" for text in texts
    ]


@pytest.mark.parametrize(
    "seed, replay_bytes", [(0, 100), (1, 2**20), (2, 2**20), (3, 2**20)]
)
def test_merges_match_tiktoken_for_arbitrary_rank_order(spark, seed, replay_bytes):
    rng = random.Random(seed)
    tokens = list(
        dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(40)
        )
    )
    ranks = BYTE_RANKS | {token: 256 + 2 * index for index, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("aaabbb ", k=rng.randint(0, 60))) for _ in range(300)
    ] + ["a" * 33, "ab" * 33]
    assert evaluate_column(
        spark, texts, BytePairCodec(ranks).encode("text", replay_bytes)
    ) == encode_with_tiktoken(ranks, texts)


def test_encodes_million_character_word(spark):
    codec = BytePairCodec(BYTE_RANKS | {b"aa": 256, b"aaaa": 257})
    assert evaluate_column(spark, ["a" * 1_000_003], codec.encode("text")) == [
        [257] * 250_000 + [256, 97]
    ]


@pytest.mark.parametrize("different_texts, times_the_text", [(700, 25), (70, 8)])
def test_encode_peak_memory_is_small_multiple_of_input_size(
    different_texts, times_the_text
):
    ranks = BYTE_RANKS | {
        bytes(pair): rank
        for rank, pair in enumerate(product(b"abcdefghil", repeat=2), 256)
    }
    codec = BytePairCodec(ranks)
    texts = pa.array(
        [random_text(index % different_texts, 500) for index in range(700)]
    )
    tracemalloc.start()
    try:
        chunks = list(codec._encode(texts))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / texts.nbytes < times_the_text
    assert pa.chunked_array(chunks).to_pylist() == encode_with_tiktoken(
        ranks, texts.to_pylist()
    )


def test_round_trip_preserves_row_alignment_with_long_and_empty_texts(spark):
    ranks = BYTE_RANKS | {b"ab": 256, b" ab": 257}
    texts = [
        text
        for seed in range(4)
        for text in ("", random_text(seed, 30_000), None, "ab" * 70_000, "ab ab", "")
    ]
    actual = evaluate_column(spark, texts, BytePairCodec(ranks).round_trip("text"))
    assert [row.ids for row in actual] == encode_with_tiktoken(ranks, texts)
    assert [bytes(row.decoded).decode() for row in actual] == [
        text or "" for text in texts
    ]


def test_decode_returns_null_for_unknown_ids_and_handles_empty_input(spark):
    codec = BytePairCodec(BYTE_RANKS | {b"hi": 300})
    ids_df = spark.createDataFrame(
        zip([[300, 33], [], None, [299], [301], [-1], [None]]), "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        b"hi!",
        b"",
        *[None] * 5,
    ]
    assert evaluate_column(spark, [], codec.decode(codec.encode("text"))) == []


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 5}])
def test_rejects_invalid_ranks(ranks):
    with pytest.raises(ValueError):
        BytePairCodec(ranks)


def test_token_digests_match_tiktoken_on_sample_data(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    encoded = encode_with_tiktoken(load_public_ranks(RANKS_FILE), docs["text"])

    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            compute_digest(" ".join(map(str, ids))),
            compute_digest(text),
        )
        for doc_id, text, ids in zip(docs["doc_id"], docs["text"], encoded, strict=True)
    ]
    assert sorted_rows(token_digests(spark, sample_dir)) == sorted_rows(expected)
