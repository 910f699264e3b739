"""Predefined queries that run each corpus operator on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.decontamination import find_contamination
from paysieve.llm.jaccard_join import near_duplicate_groups
from paysieve.llm.language_id import fit_language_classifier
from paysieve.llm.language_model import score_texts
from paysieve.llm.licenses import scan_licenses
from paysieve.llm.line_dedup import remove_boilerplate
from paysieve.llm.neighbours import build_index
from paysieve.llm.pieces import Tokenizer
from paysieve.llm.quality import fit_rule_ensemble
from paysieve.llm.sharding import shuffle_into_shards
from paysieve.llm.tables import in_fold, read_corpus_table


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sites and count the lines removed per document."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "lines_removed")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 16 shards of equal row count; return positions and text checksums."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, shards=16).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def sentencepiece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check that its token IDs decode to the original text."""
    tokenizer = Tokenizer.load(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", "text", tokenizer.encode("text").alias("token_ids")
    ).select(
        "doc_id",
        "token_ids",
        F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"),
        tokenizer.decode("token_ids").eqNullSafe(F.col("text")).alias("round_trips"),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    scores = score_texts(
        read_corpus_table(spark, data_dir, "documents"), ~in_fold(2, 7)
    )
    return scores.selectExpr(
        "doc_id",
        "NOT learned_from AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality with rules fit on 2/3 of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_rule_ensemble(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = model.classify(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier fit on 4/5 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = fit_language_classifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses from exact phrase matches and embedded license notices."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(array_sort(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 inner-product neighbours of each vector with an ID divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item IDs."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a 75% Jaccard similarity threshold on 5-word shingles."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")
