"""Five-stage pipeline from raw documents to training sequences. Each stage reads the previous stage's persisted output.

Every stage processes full texts of any length and accepts an empty table. All stages except the last preserve
their input columns, regardless of name. Rows are never dropped just for having a null or duplicate id.
"""

from pyspark.sql import DataFrame, SparkSession

from gustline.llm.frames import stored
from gustline.llm.language_id import filter_by_language_score, train_language_model
from gustline.llm.near_duplicates import NearDuplicateSettings, drop_near_duplicates
from gustline.llm.packing import pack_documents
from gustline.llm.secret_scan import mask_secrets
from gustline.llm.substring_dedup import remove_repeats
from gustline.llm.tables import read_corpus_table
from gustline.llm.tokenization import resolve_tokenizer_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters, or in which no corpus language accounts for 65% of the letters.

    This drops null and empty texts, as well as language ties. The model is trained on rows with a `lang` label;
    if there are none, all texts containing a letter are kept. Duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, train_language_model(docs), min_score=0.65)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one. Null texts and texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(
        docs, NearDuplicateSettings(shingle_words=5, similarity=0.8)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 250 bytes or over 50 words, and drop documents emptied as a result.

    All occurrences are removed, so no tie-breaking is needed. Null and empty texts, and texts without such
    substrings, are unchanged.
    """
    return remove_repeats(docs, min_length=250, min_words=51)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens, merging overlapping matches. All rows are kept, including null texts."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and pack the ids into sequences bucketed by power-of-two lengths up to 2,048.

    A null or empty text yields a sequence containing only the end token id. Duplicate rows are each packed once.
    """
    return pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, max_length=2048
    )


STAGES = [
    ("language_id", identify_language),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", remove_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output to the shared directory as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
