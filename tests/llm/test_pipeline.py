"""Tests for the five pipeline stages on a corpus with injected cases. The credential is fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cleanmart.cli import discover_jobs, main
from cleanmart.llm import bpe, jobs
from cleanmart.sources.inputs import read_inputs
from tests.llm.support import replace_words
from tests.support import assert_same_rows, frame
from tests.test_lost_executors import simulate_executor_loss


@pytest.fixture(scope="module")
def originals(spark, tiny_data) -> list[str]:
    """Build texts from the corpus vocabulary that are not near-duplicates of any document."""
    docs = spark.read.parquet(f"{tiny_data}/documents.parquet")
    english_docs = docs.filter(
        "lang = 'en' AND length(text) > 1500 AND text RLIKE '^[A-Za-z,. \\n]*$'"
    )
    words = " ".join(
        row.text for row in english_docs.orderBy("doc_id").collect()
    ).split()[::-1]
    return [" ".join(words[start::4][:200]) for start in range(4)]


@pytest.fixture(scope="module")
def corpus(spark, tiny_data, originals, tmp_path_factory) -> str:
    docs, benchmark = read_inputs(spark, tiny_data, "documents", "benchmark")
    texts = [
        originals[0],
        f"{originals[1]} password: hunter2hunter2",
        originals[0],
        replace_words(originals[0], [100]),
        f"{originals[2]} {replace_words(benchmark.first().text, [5, 12])}",
        None,
        "12 34 56",
        "今天天气很冷孩子们都留在家里没有出去玩",
    ]
    rows = [
        (1000 + i, text, None, "planted", len(text or ""))
        for i, text in enumerate(texts)
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs.union(frame(spark, docs.schema, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_stages_handle_injected_cases_and_match_full_run(
    spark, corpus, originals, tmp_path
):
    docs = input_docs = spark.read.parquet(f"{corpus}/documents.parquet")
    retained_cases = []
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        run_stage(spark, docs, corpus).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        retained_cases.append(
            sorted(row.doc_id - 1000 for row in docs.filter("doc_id >= 1000").collect())
        )
    assert retained_cases == [[0, 1, 2, 3, 4], [0, 1, 4], [0, 1], [0, 1], [0, 1]]
    assert docs.count() > 0.8 * input_docs.count()

    decoded = bpe.decode(docs.filter("doc_id >= 1000"), bpe.Vocabulary.load())
    texts = originals[0], f"{originals[1]} password: [SECRET]"
    assert_same_rows(
        decoded.select("decoded", "n_chars"), [(text, len(text)) for text in texts]
    )
    assert_same_rows(corpus_pipeline.run(spark, corpus), docs)


def test_empty_corpus_returns_empty_result(spark, tiny_data):
    docs, benchmark = read_inputs(spark, tiny_data, "documents", "benchmark")
    tables = {"documents": docs.limit(0), "benchmark": benchmark.limit(0)}
    assert corpus_pipeline.run(spark, tables).isEmpty()


def test_language_filter_keeps_all_rows_of_unlabelled_corpus(spark, tiny_data):
    docs = spark.read.parquet(f"{tiny_data}/documents.parquet")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    filtered = corpus_pipeline.keep_known_languages(spark, unlabelled, tiny_data)
    assert filtered.count() == docs.count()


@pytest.mark.parametrize(
    "job",
    [jobs.shard_documents, jobs.remove_repeated_passages, jobs.find_near_duplicates],
)
def test_shuffle_jobs_recover_from_executor_loss(spark, tiny_data, as_if_huge, job):
    result = job(spark, tiny_data)
    expected = result.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)


def test_corpus_job_runs_from_cli(spark, tiny_data, output):
    args = ["shard_documents", "--data", tiny_data, "--n-shards", "3", "--save", output]
    main(args, discover_jobs([jobs]))
    assert_same_rows(
        spark.read.parquet(output).select("shard").distinct(), zip(range(3))
    )
