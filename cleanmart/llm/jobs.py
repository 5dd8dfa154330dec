"""Corpus processing jobs. Each applies one operator to a full table and returns per-row results.

`data` provides the tables `documents` (`doc_id`, `text`, `lang`), `labels` (`doc_id`, `quality`),
`pages` (`page_id`, `url`, `html`) and `benchmark` (`item_id`, `text`). When an operator's output
is as large as the corpus, the job returns counts and a checksum instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.llm import bpe, labelled
from cleanmart.llm.decontamination import find_leaks
from cleanmart.llm.extraction import extract_text, fit_block_tree
from cleanmart.llm.language import fit_languages, identify_languages
from cleanmart.llm.line_filter import fit_line_model, classify_lines
from cleanmart.llm.minhash import MinHashSettings, group_near_duplicates
from cleanmart.llm.quality import fit_quality_model, score_quality
from cleanmart.llm.repeats import remove_repeats
from cleanmart.llm.sampling import in_fold
from cleanmart.llm.secrets import ENTROPY_KIND, SECRET_PATTERNS, find_secrets
from cleanmart.llm.sharding import (
    assign_shards,
    add_shard,
    build_uniform_tree,
    shard_for_key,
)
from cleanmart.sources.inputs import Inputs, read_input, read_repartitioned


def predict_languages(spark: SparkSession, data: Inputs) -> DataFrame:
    """Predict the language of every document, with a score from 0 to 1.

    The model is trained on the `lang` column, with 20% of the documents `held_out` for evaluation.
    Text with no letters is labelled `und`.
    """
    docs = read_repartitioned(spark, data, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    model = fit_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def extract_page_texts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Extract the main text of every web page, removing menus, adverts, comments and markup."""
    tree = fit_block_tree(labelled.load_page_blocks(spark))
    pages = extract_text(read_repartitioned(spark, data, "pages"), tree)
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def apply_quality_rules(spark: SparkSession, data: Inputs) -> DataFrame:
    """Flag the documents that pass the length, repetition and content ratio checks."""
    model = fit_line_model(labelled.load_text_lines(spark))
    classified = classify_lines(read_repartitioned(spark, data, "documents"), model)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return classified.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def shard_documents(spark: SparkSession, data: Inputs, n_shards: int = 40) -> DataFrame:
    """Assign every document a shard, based only on its ID, and a slot within that shard.

    `size` is the text length in bytes plus a 16-byte record header. `grown_shard` is the assignment
    after adding a new region with one shard: either unchanged or the new shard.
    """
    tree = build_uniform_tree(n_shards)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = read_input(spark, data, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    grown_shard = shard_for_key(F.col("doc_id"), add_shard(tree)).alias("grown_shard")
    strategy = F.lit("key").alias("law")
    return assign_shards(records, tree).select(
        *records.columns, strategy, "shard", "slot", grown_shard
    )


def scan_secrets(spark: SparkSession, data: Inputs) -> DataFrame:
    """List the credentials in every document as `kind:start:end`, and count them by pattern.

    Spans cover the full match, so an assignment's span starts at its keyword. `base_sha256` is the
    checksum of the list excluding entropy-based detections.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span.kind == kind)).cast("long")

    pattern_matches = F.filter("secrets", lambda span: span.kind != ENTROPY_KIND)
    return find_secrets(
        read_repartitioned(spark, data, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in SECRET_PATTERNS
        ),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def remove_repeated_passages(
    spark: SparkSession, data: Inputs, min_bytes: int = 200
) -> DataFrame:
    """Remove duplicate passages of at least `min_bytes` and report per-document statistics."""
    deduped = remove_repeats(read_repartitioned(spark, data, "documents"), min_bytes)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("remaining")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def tokenize_documents(
    spark: SparkSession, data: Inputs, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report token counts and checksums of both outputs.

    `tokenizer` is a byte-level BPE file, by default `byte_bpe_50k.json` in `TOKENIZER_DIR`.
    """
    docs = read_repartitioned(spark, data, "documents")
    return bpe.round_trip(docs, bpe.Vocabulary.load(tokenizer)).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_near_duplicates(
    spark: SparkSession,
    data: Inputs,
    shingle_words: int = 4,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Cluster documents by word shingle similarity and mark the first of each cluster as `kept`."""
    settings = MinHashSettings(shingle_words, min_similarity)
    grouped = group_near_duplicates(
        read_repartitioned(spark, data, "documents"), settings
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def classify_quality(
    spark: SparkSession, data: Inputs, min_score: float = 0.7
) -> DataFrame:
    """Score every document's quality from 0 to 1, and predict 1 if it is at least `min_score`.

    The model is trained on `labels`, with 25% of the documents `held_out` for evaluation.
    """
    docs = read_repartitioned(spark, data, "documents")
    held_out = in_fold(2, 4)
    model = fit_quality_model(docs, read_input(spark, data, "labels").filter(~held_out))
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def find_benchmark_leaks(spark: SparkSession, data: Inputs) -> DataFrame:
    """Flag the documents that contain a verbatim or edited copy of a benchmark item.

    `item_id` is the best-scoring of the `n_items` matches, and `score` is 1 for a full verbatim
    copy. Clean documents have a null `item_id` and a score of 0.
    """
    docs = read_repartitioned(spark, data, "documents")
    items = read_input(spark, data, "benchmark")
    n_items = F.size("leaks").cast("long")
    best_match = F.get("leaks", 0)
    return find_leaks(docs, items).select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        F.coalesce(best_match["score"], F.lit(0.0)).alias("score"),
        best_match["item_id"].alias("item_id"),
        n_items.alias("n_items"),
    )
