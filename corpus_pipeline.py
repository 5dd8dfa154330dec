"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the directory of the input tables. All but the last stage preserve the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.llm import bpe
from cleanmart.llm.decontamination import drop_contaminated
from cleanmart.llm.language import fit_languages, filter_by_language
from cleanmart.llm.minhash import drop_near_duplicates
from cleanmart.llm.secrets import redact_secrets
from cleanmart.runtime.scratch import staged_result
from cleanmart.sources.inputs import read_input, read_repartitioned


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is not among the corpus's language labels."""
    return filter_by_language(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or edited item from the `benchmark` table."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, replacing `text` with `token_ids` and `n_tokens`."""
    encoded_df = bpe.encode(docs, bpe.Vocabulary.load())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, then
    deleted once the next stage's output has been written.
    """

    @staged_result
    def run_stages(stages: list) -> DataFrame:
        *upstream_stages, (_, last_stage) = stages
        docs = (
            run_stages(upstream_stages)
            if upstream_stages
            else read_repartitioned(spark, sf_dir, "documents")
        )
        return last_stage(spark, docs, sf_dir)

    return run_stages(STAGES)
