import zlib

import numpy as np
from pyspark.sql import functions as F

from cleanmart.llm import jobs, quality
from cleanmart.llm.quality import fit_additive_model, fit_quality_model, score_quality
from cleanmart.sources.inputs import read_inputs
from tests.llm.support import collect_by_id, make_documents, random_text
from tests.support import frame

FEATURES = np.random.default_rng(0).random((4000, 4))


def held_out_accuracy(labels, **fit_kwargs):
    model = fit_additive_model(FEATURES[:3000], labels[:3000].astype(int), **fit_kwargs)
    return model, np.mean((model.probability(FEATURES[3000:]) > 0.5) == labels[3000:])


def test_main_effect_learns_non_monotonic_relationship():
    _, accuracy = held_out_accuracy(abs(FEATURES[:, 2] - 0.5) < 0.2, n_pairs=0)
    assert accuracy > 0.98


def test_learning_xor_requires_pairwise_interaction():
    labels = (FEATURES[:, 1] > 0.5) != (FEATURES[:, 3] > 0.5)
    model, accuracy = held_out_accuracy(labels, n_pairs=1)
    assert (1, 3) in model.tables
    assert accuracy > 0.95
    assert held_out_accuracy(labels, n_pairs=0)[1] < 0.6


def test_score_defaults_to_half_without_valid_labels(spark):
    docs = make_documents(spark, [None, "", random_text(1, 20)])
    labels = frame(
        spark, "doc_id long, quality int", [(0, None), (1, 5), (None, 1), (99, 0)]
    )
    assert (
        collect_by_id(score_quality(docs, fit_quality_model(docs, labels)), "score")
        == [0.5] * 3
    )


def test_training_set_is_capped_at_max_examples(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_additive_model", lambda features, labels: len(labels)
    )
    docs = make_documents(spark, map(str, range(500)))
    assert (
        fit_quality_model(docs, docs.withColumn("quality", F.lit(1)), max_examples=40)
        == 40
    )


def test_held_out_documents_are_scored_without_label_leakage(spark, sample_data):
    docs, labels = read_inputs(spark, sample_data, "documents", "labels")
    true_labels = dict(labels.select("doc_id", "quality").collect())
    result = sorted(jobs.classify_quality(spark, sample_data).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in result
    )
    held_out = [row for row in result if row.held_out and row.doc_id in true_labels]
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in held_out
            if true_labels[row.doc_id] == label
        ]
        assert np.mean(is_correct) > 0.9

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out]).cast("int")
    flipped = labels.withColumn("quality", F.col("quality").bitwiseXOR(is_held_out))
    rerun = jobs.classify_quality(
        spark, {"documents": docs.repartition(3), "labels": flipped}
    )
    assert sorted(rerun.collect()) == result
