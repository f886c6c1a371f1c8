"""Line-level deduplication to remove boilerplate repeated across documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode_outer,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from martkit.llm.staging import settled
from martkit.operators.skew import lookup_join
from martkit.runtime.scratch import stage


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove common lines from ``text`` and add ``n_lines`` (the original count) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least ``min_length``
    code points that appears in at least ``min_documents`` documents is kept only in the document with
    the highest ``doc_id``.

    All rows are returned. Null or empty text counts as one empty line and is left unchanged. Rows with
    the same id count as one document, and rows with a null id are neither counted nor modified. Other
    columns pass through, but existing ``n_lines`` and ``n_dropped`` columns are overwritten.
    """
    drop_positions = _find_positions_to_drop(docs, min_documents, min_length)
    join_condition = (docs["doc_id"] == drop_positions["doc_id"]) & (
        xxhash64(docs["text"]) == drop_positions["variant"]
    )
    # The generator blocks predicate pushdown; a pushed-down filter would split the text once per line.
    lines = explode_outer(array(_split_lines(docs["text"]))).alias("lines")
    joined = docs.join(drop_positions, join_condition, "left").select(
        struct(docs["*"]).alias("doc"), lines, drop_positions["positions"]
    )
    keep_positions = array_except(sequence(lit(0), size("lines") - 1), "positions")
    cleaned_text = array_join(
        transform(keep_positions, lambda position: col("lines")[position]), "\n"
    )
    doc = (
        col("doc")
        .withField(
            "text", when(isnull("positions"), col("doc.text")).otherwise(cleaned_text)
        )
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", coalesce(array_size("positions"), lit(0)).cast("long"))
    )
    return joined.select(doc.alias("doc")).select("doc.*")


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


@settled
def _find_positions_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the line positions to drop from each text. Shuffles 128-bit line hashes instead of the lines."""
    texts = docs.filter(isnotnull("doc_id")).select(
        "doc_id", xxhash64("text").alias("variant"), "text"
    )
    lines = texts.select(
        "doc_id",
        "variant",
        posexplode(_split_lines(col("text"))).alias("position", "line"),
    )
    trimmed = btrim("line", lit(string.whitespace))
    line_hash = unhex(
        md5(translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    )
    hashed_lines = stage(
        lines.filter(length(trimmed) >= min_length)
        .withColumn("key", line_hash)
        .drop("line")
    )
    common_lines = (
        hashed_lines.groupBy("key")
        .agg(count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper"))
        .filter(col("holders") >= min_documents)
    )
    duplicates = lookup_join(
        hashed_lines,
        stage(common_lines),
        ["key"],
        "inner",
        where=col("doc_id") != col("keeper"),
    )
    return duplicates.groupBy("doc_id", "variant").agg(
        collect_set("position").alias("positions")
    )
