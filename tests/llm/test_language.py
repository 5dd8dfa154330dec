import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cleanmart.llm import jobs, language
from cleanmart.llm.language import (
    SpectrumFeatures,
    fit_languages,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import collect_by_id, make_documents
from tests.support import frame

LABELLED = [
    (1, "the weather was cold and the children stayed at home", "en"),
    (2, "she thought that they would come with their friends", "en"),
    (3, "das Wetter war kalt und die Kinder blieben zu Hause", "de"),
    (4, "sie dachte, dass wir mit unseren Freunden kommen würden", "de"),
    (5, "погода была холодной и дети остались дома", "ru"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        frame(spark, "doc_id long, text string, lang string", LABELLED)
    )


def presence(texts, spectrum=SpectrumFeatures()):
    return np.vstack(list(spectrum.presence(pa.array(texts))))


def test_kernel_matches_normalized_ngram_overlap():
    def extract_ngrams(text):
        padded = f"    {text}    "
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        }

    texts = ["banana bandana", "a bandit and a banana", "xyz"]
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for a in ngram_sets] for b in ngram_sets
    ]
    features = presence(texts, SpectrumFeatures(bits=22))
    assert np.allclose(features @ features.T, expected, atol=1e-5)


def test_features_are_independent_of_batch_position(monkeypatch):
    texts = [text for _, text, _ in LABELLED] * 7
    batch_features = presence(texts)
    monkeypatch.setattr(language, "SLICE_BYTES", 7)
    assert np.array_equal(
        batch_features, np.vstack([presence([text]) for text in texts])
    )


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    texts = [text for _, text, _ in LABELLED]
    labels = [label for _, _, label in LABELLED]
    x_train = presence(texts)
    x_test = presence(["the children were with their friends"])
    targets = np.array(
        [[label == lang for lang in model.languages] for label in labels], float
    )
    expected = (
        x_test
        @ x_train.T
        @ np.linalg.solve(x_train @ x_train.T + 0.05 * np.eye(5), targets)
    )
    assert np.allclose(x_test @ model.weights, expected, atol=1e-3)


def test_texts_without_letters_are_undetermined(spark, model):
    docs = make_documents(
        spark, [None, "", "12 + 3 = 15 €", "THE COLD WEATHER", "Дети дома"]
    )
    predictions = collect_by_id(identify_languages(docs, model), "lang_pred", "score")
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [lang for lang, _ in predictions[3:]] == ["en", "ru"]


def test_filters_out_unknown_and_unwanted_languages(spark, model):
    texts = [
        LABELLED[0][1],
        LABELLED[2][1],
        "今天天气很冷孩子们都留在家里没有出去玩",
        "1234",
    ]
    docs = make_documents(spark, texts)
    assert collect_by_id(filter_by_language(docs, model), "text") == texts[:2]
    assert (
        collect_by_id(filter_by_language(docs, model, wanted=["de"]), "text")
        == texts[1:2]
    )


def test_predicts_held_out_documents_without_label_leakage(spark, sample_data):
    docs = spark.read.parquet(f"{sample_data}/documents.parquet")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    predictions = sorted(jobs.predict_languages(spark, sample_data).collect())
    held_out = [row for row in predictions if row.held_out]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out])
    relabelled_df = docs.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    rerun_df = jobs.predict_languages(
        spark, {"documents": relabelled_df.repartition(5)}
    )
    assert collect_by_id(rerun_df, "lang_pred") == [
        row.lang_pred for row in predictions
    ]
