"""Queries that run the corpus operators. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size

from martkit.llm.batches import to_utf8_bytes
from martkit.llm.bpe import Tokenizer
from martkit.llm.chat import render_per_participant
from martkit.llm.decontamination import find_contamination
from martkit.llm.embedding_dedup import near_duplicate_vectors
from martkit.llm.jaccard_join import near_duplicate_groups
from martkit.llm.language_id import train_language_model
from martkit.llm.line_dedup import drop_common_lines
from martkit.llm.quality import score_quality, train_classifier
from martkit.llm.substring_dedup import remove_duplicate_substrings
from martkit.llm.toxicity import train_toxicity

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, holding out one of five folds from training.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = read(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    classifier = train_classifier(
        docs, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_quality(docs, classifier, host=col("source"), path=col("lang"))
    return scored.select(
        "doc_id",
        is_held_out,
        "score",
        _predicted_label(),
        "text_score",
        "site_prior",
        "host",
        "path",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded bytes."""
    round_trip = Tokenizer.from_rank_file(VOCABULARY).round_trip("text")
    tokenized = read(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("coded")
    )
    return tokenized.select(
        "doc_id",
        (length("coded.packed") / 4).cast("long").alias("n_tokens"),
        sha2("coded.packed", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingle sets have a Jaccard similarity of at least 0.85."""
    groups = near_duplicate_groups(
        read(spark, data_dir, "documents"), width=4, threshold=0.85
    )
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeat occurrences of 100-byte substrings, returning counts and a digest of each remaining text."""
    zero = lit(0).cast("long")
    return remove_duplicate_substrings(
        read(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        aggregate(
            "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
        ).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict document-level and span-level languages, holding out one of three folds from training."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, of=3)
    predictions = docs.select(
        "doc_id",
        train_language_model(docs.filter(~is_held_out)).identify("text").alias("found"),
    )
    return predictions.select(
        "doc_id",
        is_held_out,
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's 5-word shingles."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, returning counts and a digest of each remaining text."""
    cleaned = drop_common_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(to_utf8_bytes("text"), 256).alias("kept_sha256"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation and its loss mask once per participant, with that participant as the assistant."""
    return render_per_participant(read(spark, data_dir, "conversations"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from training."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    model = train_toxicity(docs, read(spark, data_dir, "labels").filter(~is_held_out))
    return docs.select(
        "doc_id", is_held_out, model.score("text").alias("score")
    ).select("*", _predicted_label())


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with a cosine similarity of at least 0.9 and flag the first in each group as ``kept``."""
    groups = near_duplicate_vectors(read(spark, data_dir, "embeddings"), threshold=0.9)
    return groups.withColumn("kept", col("vec_id") == col("component_id"))


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")


def _predicted_label() -> Column:
    return (col("score") >= 0.5).cast("int").alias("predicted")
