import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm.language_id import (
    fit_linear_svm,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from skytally.llm.queries import (
    document_languages,
    is_held_out,
    fit_language_model,
    read_table,
)
from tests.llm.corpora import assert_columns_preserved, documents, with_clashing_columns

# Syllables for synthetic languages. The first three languages differ by only one syllable.
SYLLABLES = {
    "da": ["sk", "en", "et", "or", "ød"],
    "no": ["sk", "en", "et", "or", "kj"],
    "sv": ["sk", "en", "et", "or", "äv"],
    "ru": ["ст", "но", "ра", "ко"],
    "xx": ["zu", "qi", "wa"],
}


def generate_text(rng, language, words=40):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, language), language)
        for language in SYLLABLES
        for _ in range(60)
    ]
    rows += [rows[0]] * 500 + [
        (None, "da"),
        ("12 34", "digits"),
        (generate_text(rng, "da"), None),
    ]
    return train_language_model(
        spark.createDataFrame(rows, "text string, lang string"), max_training_rows=200
    )


def test_svm_finds_maximum_margin():
    features = np.array([[1, 0], [0, 1], [0.96, -0.28]], np.float32)
    assert fit_linear_svm(features, np.array([1, -1, 1]), epochs=100) == pytest.approx(
        [1, -1], abs=1e-3
    )


def test_model_classifies_by_family_then_by_language_within_family(model):
    assert model.family_vote.classes == ["germanic", "slavic", "xx"]
    svm_counts = {
        family: len(classifier.weights)
        for family, classifier in model.language_votes.items()
    }
    assert svm_counts == {"germanic": 3, "slavic": 0, "xx": 0}


def test_distinguishes_closely_related_languages(spark, model):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    predictions = identify_languages(
        spark.createDataFrame(rows, "text string, lang string"), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_edge_case_rows(spark, model):
    rng = random.Random(2)
    long_text = (
        generate_text(rng, "sv", 2000) + " " + generate_text(rng, "ru", 50_000).upper()
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 — 34 €"),
        (None, generate_text(rng, "xx")),
        (4, long_text),
        (4, long_text),
    ]
    docs = with_clashing_columns(documents(spark, rows), "score", "guess")
    predictions = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "xx",
        "ru",
        "ru",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    assert_columns_preserved(predictions)
    assert filter_by_language_score(docs, model).collect() == docs.collect()[3:]


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(spark.createDataFrame([], "text string, lang string"))
    assert (
        identify_languages(documents(spark, [(1, "word")]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, medium_archive):
    labels_df = read_table(spark, medium_archive, "documents").select("doc_id", "lang")
    predictions = (
        document_languages(spark, medium_archive).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_archive):
    docs = read_table(spark, small_archive, "documents")
    relabelled_df = docs.withColumn(
        "lang", F.when(is_held_out(), "zz").otherwise(F.col("lang"))
    ).repartition(3)
    assert np.array_equal(
        fit_language_model(docs).family_vote.weights,
        fit_language_model(relabelled_df).family_vote.weights,
    )
