"""Predefined queries that run the corpus operators on full tables, given a Spark session and a data directory.

The directory contains the `documents`, `labels`, `pages` and `embeddings` Parquet tables. When an operator outputs
text or token ids, its query returns their sizes and digests instead, so that results are cheap to compare.
"""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from gustline.llm.bpe import Vocabulary, round_trip
from gustline.llm.frames import DOC_ID, TEXT, broadcast_if_small
from gustline.llm.language_id import identify_languages, train_language_model
from gustline.llm.maxscore import quantize_embeddings, top_k
from gustline.llm.near_duplicates import NearDuplicateSettings, group_near_duplicates
from gustline.llm.ngram_counts import count_ngrams
from gustline.llm.packing import bucket_pieces, decompose
from gustline.llm.perplexity import filter_by_perplexity
from gustline.llm.quality_rules import evaluate_quality
from gustline.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from gustline.llm.substring_dedup import find_repeats
from gustline.llm.tables import read_corpus_table
from gustline.llm.tokenization import resolve_tokenizer_path
from gustline.llm.warc import read_archives, write_archives
from gustline.sources.scratch import create_scratch_folder


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% of documents marked `held_out` from training."""
    held_out = crc32(col(DOC_ID).cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = train_language_model(docs.filter(~col("held_out")))
    predictions = identify_languages(docs.select(DOC_ID, "held_out", TEXT), model)
    return predictions.select(
        DOC_ID, "held_out", "lang_pred", "score", size("segments").alias("n_segments")
    )


def power_of_two_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into training sequences of 1 to 2,048 tokens, each with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sequences = decompose(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, max_length=2048
    )
    return bucket_pieces(
        sequences.select(
            DOC_ID, "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base rule, a digest of those full-match spans, and all rules' spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(read_corpus_table(spark, data_dir, "documents"), rules).select(
        DOC_ID,
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and whether it passes the filter for its language.

    The model is trained on all documents that are labelled high quality and not labelled toxic.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    train_ids = labels.filter(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select(DOC_ID)
    return filter_by_perplexity(
        docs,
        count_ngrams(docs.join(broadcast_if_small(train_ids), DOC_ID, "left_semi")),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the retained bytes."""
    n_bytes = zeroifnull(octet_length(TEXT)).cast("bigint")
    return find_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_length=400
    ).select(
        DOC_ID,
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the results of the fixed rules and the language/source outlier check."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return evaluated.select(DOC_ID, *count_columns, "base_failed", "kept", "distance")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return the records read back from them."""
    archive_dir = create_scratch_folder(spark, "archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        archive_dir,
        captured_at=datetime.now(UTC),
    )
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using two-word shingles and a similarity threshold of 0.8."""
    settings = NearDuplicateSettings(shingle_words=2, similarity=0.8)
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), settings
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th embedding by quantized inner product, excluding self-matches."""
    vectors = quantize_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        scale=256,
    )
    return top_k(
        vectors.filter(col("id") % 50 == 0), vectors, k=5, skip_own=True
    ).withColumnRenamed("id", "vec_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path("byte_bpe_50k.json"))
    return round_trip(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        DOC_ID,
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
