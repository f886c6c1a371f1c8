"""From raw documents to token ids: filter toxicity, remove boilerplate, deduplicate, decontaminate and tokenize.

The data directory contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each stage
takes the session, the previous stage's output and that directory. All stages except the last preserve
their input columns. No stage drops a document just because its input text is null or empty, and an
empty input produces an empty output.

When run as a script, it persists each stage's output and resumes after the last completed stage.
"""

import argparse
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, size, struct

from martkit.llm.batches import deduplicate_by_id
from martkit.llm.bpe import Tokenizer
from martkit.llm.decontamination import find_contamination
from martkit.llm.jaccard_join import near_duplicate_groups
from martkit.llm.line_dedup import drop_common_lines
from martkit.llm.queries import VOCABULARY, read
from martkit.llm.toxicity import train_toxicity
from martkit.runtime.scratch import scratch_scope, stage
from martkit.runtime.session import create_cluster_session, create_local_session
from martkit.runtime.storage import Folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and keep the rows that score below 0.5."""
    model = train_toxicity(docs, read(spark, data_dir, "labels"))
    return docs.filter(model.score("text") < 0.5)


def cut_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last. Drop documents this leaves blank."""
    cleaned_df = drop_common_lines(
        docs.select("doc_id", "text", struct("*").alias("doc"))
    )
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    became_blank = (col("n_dropped") > 0) & ~col("text").rlike(r"\S")
    return cleaned_df.filter(~became_blank).select(doc.alias("doc")).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Rows with a null id are dropped.

    Near duplicates have a Jaccard similarity of at least 0.8 over 5-word shingles.
    """
    duplicates_df = near_duplicate_groups(docs).filter(
        col("doc_id") != col("component_id")
    )
    return _exclude_documents(
        deduplicate_by_id(docs.filter(isnotnull("doc_id"))), duplicates_df
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop all rows of ids whose text contains a benchmark item. Null ids can't be checked and are also dropped."""
    return _exclude_documents(
        docs.filter(isnotnull("doc_id")),
        find_contamination(docs, read(spark, data_dir, "benchmark")),
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, token_ids)`` for each row. Fail if the ids don't decode back to the text."""
    token_ids = Tokenizer.from_rank_file(VOCABULARY).encode("text", verify=True)
    encoded_df = docs.select("doc_id", token_ids.alias("token_ids"))
    return encoded_df.select(
        "doc_id", size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_common_lines),
    ("jaccard_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared scratch directory."""
    docs = read(spark, data_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, data_dir))
    return docs


def run_pipeline(spark: SparkSession, data_dir: str, output: str) -> list[dict]:
    """Run the stages with no completed result under ``output`` and return every stage's row count and location.

    Each attempt writes to its own directory, so nothing is overwritten and partial results are never read.
    An output directory is tied to one snapshot of the input: use a new one when the documents change.
    """
    docs = read(spark, data_dir, "documents")
    report = []
    for stage_number, (name, transform) in enumerate(STAGES, start=1):
        stage_dir = Folder(spark, f"{output}/{stage_number}-{name}")
        completed = [
            attempt
            for attempt in stage_dir.names("write-*")
            if stage_dir.holds(f"{attempt}/_SUCCESS")
        ]
        attempt = completed[0] if completed else f"write-{uuid.uuid4().hex}"
        location = f"{stage_dir.location}/{attempt}"
        if not completed:
            with scratch_scope():
                transform(spark, docs, data_dir).write.parquet(location)
        docs = spark.read.parquet(location)
        report.append(
            {
                "stage": name,
                "rows": docs.count(),
                "resumed": bool(completed),
                "location": location,
            }
        )
    return report


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="the folder that holds the documents, their labels and the benchmark",
    )
    parser.add_argument("output", help="the folder for the results of the stages")
    parser.add_argument(
        "--cores", type=int, help="run on this machine instead of under spark-submit"
    )
    args = parser.parse_args(argv)
    spark = (
        create_local_session(args.cores)
        if args.cores
        else create_cluster_session("corpus pipeline")
    )
    print(json.dumps(run_pipeline(spark, args.data, args.output), indent=2))


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    excluded_ids = excluded_df.select("doc_id")
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    main()
