import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayline.llm.jobs import document_languages
from quayline.llm.language_id import build_codewords, fit_language_identifier
from tests.llm.corpus import evaluate_column, random_text
from tests.support import frame

# Synthetic languages, each using nine letters sampled from a shared alphabet.
ALPHABETS = {
    f"l{n:02}": "".join(random.Random(n).sample("abcdefghijklmnopqrstuvwxyzéñ", 9))
    for n in range(12)
}


def fit(spark, records):
    return fit_language_identifier(frame(spark, records, "text string, lang string"))


@pytest.fixture(scope="module")
def identifier(spark):
    examples = [
        (random_text(seed, 150, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(6)
    ]
    return fit(
        spark,
        [
            *examples,
            *[examples[0]] * 40,
            (None, "l00"),
            ("12 34", "digits"),
            ("words", None),
        ],
    )


@pytest.mark.parametrize(
    "classes, distance", [(2, 1), (4, 4), (6, 16), (7, 12), (100, 20)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    classes, distance
):
    codewords = build_codewords(classes)
    hamming_distances = (codewords[:, None] != codewords[None]).sum(axis=2)
    assert hamming_distances[np.triu_indices(classes, 1)].min() >= distance
    assert (np.abs(codewords.sum(axis=0)) < classes).all()


def test_classifies_unseen_texts_in_all_languages(spark, identifier):
    predictions = evaluate_column(
        spark,
        [random_text(77, 40, letters) for letters in ALPHABETS.values()],
        identifier.predict("text"),
    )
    assert (
        [row.lang for row in predictions]
        == list(ALPHABETS)
        == list(identifier.languages)
    )
    assert all(0.5 < row.score <= 1 and not row.ambiguous for row in predictions)


def test_decoding_corrects_bit_errors(identifier):
    margins = identifier.code.astype(float)
    margins[:, :4] *= -1
    assert identifier.losses(margins).argmin(axis=1).tolist() == list(range(12))
    assert identifier.trust.sum(axis=1) == pytest.approx(1)


def test_prediction_uses_full_text(spark, identifier):
    text = f"{random_text(1, 2000, ALPHABETS['l01'])} {random_text(2, 40_000, ALPHABETS['l05'])}"
    assert evaluate_column(spark, [text], identifier.predict("text"))[0].lang == "l05"


def test_even_language_mix_is_ambiguous(spark):
    binary_model = fit(
        spark,
        [(random_text(0, 300, "abc"), "first"), (random_text(0, 300, "xyz"), "second")],
    )
    first = random_text(1, 99, "abc")
    second = random_text(1, 99, "xyz")
    mixed, monolingual = evaluate_column(
        spark, [f"{first} {second}", second], binary_model.predict("text")
    )
    assert mixed.ambiguous and mixed.score < 0.6
    assert (monolingual.lang, monolingual.ambiguous) == ("second", False)


def test_texts_without_letters_are_undetermined(spark, identifier):
    *no_letter_predictions, unseen_script_prediction = evaluate_column(
        spark, [None, "", " \n", "12 + 3 😀", "漢字"], identifier.predict("text")
    )
    assert {tuple(row) for row in no_letter_predictions} == {
        ("und", 0.0, True)
    } and unseen_script_prediction.lang in ALPHABETS


@pytest.mark.parametrize(
    "records, expected",
    [
        ([], ("und", 0.0, True)),
        ([("a", "only")], ("only", 1.0, False)),
        ([("a", "y"), ("a", "x")], ("x", 0.5, True)),
    ],
)
def test_empty_single_language_and_tied_training_data(spark, records, expected):
    assert (
        tuple(
            evaluate_column(spark, ["some words"], fit(spark, records).predict("text"))[
                0
            ]
        )
        == expected
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labeled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labeled_df, "doc_id")
    )
    assert held_out_df.agg(F.avg(F.expr("int(lang_pred = lang)"))).first()[0] > 0.98
