"""Exact deduplication of texts with a two-pass Bloom filter.

The first pass hashes every text and marks the filter cells that two or more
texts fall into. In the second pass a text whose cell is unmarked is certainly
unique and passes straight through; only the others are shuffled and grouped by
their full SHA-256. Texts are equal when identical after lower-casing A to Z;
null counts as the empty text. The copy with the largest doc_id stays; of rows
that repeat both doc_id and text, one stays. Extra columns are carried along
whatever their names; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bucketeer.llm.common import (
    frees_memory, in_filter, join_groups, key_filter, materialise, prepare_python, table, text_bytes,
)


@F.arrow_udf(StringType())
@frees_memory
def text_sha256(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Lower-case hex SHA-256 of each text in UTF-8, lower-cased A to Z first (bytes.lower leaves the rest)."""
    for text in batches:
        yield pa.array([hashlib.sha256(x.lower()).hexdigest() for x in text_bytes(text)], pa.string())


def possibly_repeated(hashed: DataFrame, repeats: Broadcast) -> DataFrame:
    """``hashed`` with column ``repeated``: false only where text_sha256 is certainly unique."""
    prepare_python(hashed.sparkSession)

    @F.arrow_udf("boolean")
    def repeated(key: pa.Array) -> pa.Array:
        return pa.array(in_filter(key.to_numpy(zero_copy_only=False), repeats.value))

    return hashed.withColumn("repeated", repeated(F.xxhash64("text_sha256")))


def repeat_filter(hashed: DataFrame) -> Broadcast:
    """First pass: the filter cells that two or more rows of a written table of text_sha256 share."""
    return key_filter(hashed.select(F.xxhash64("text_sha256")), hashed.count(), repeated=True)


def hash_texts(documents: DataFrame, name: str) -> DataFrame:
    """Write doc_id and text_sha256 of every row, with a row number that tells repeated rows apart."""
    prepare_python(documents.sparkSession)
    return materialise(documents.select("doc_id", text_sha256("text").alias("text_sha256"),
                                        F.monotonically_increasing_id().alias("row_no")), name)


def copy_groups(documents: DataFrame) -> DataFrame:
    """For every row: keep_id (the copy that stays), group_size, kept and text_sha256."""
    hashed = hash_texts(documents, "text-hashes")
    rows = possibly_repeated(hashed, repeat_filter(hashed))
    unique = rows.where(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    shared = rows.where("repeated")
    groups = shared.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row_no")).alias("keep"),
                                               F.count(F.lit(1)).alias("group_size"))
    grouped = join_groups(shared, groups, "text_sha256", "group_size", hashed.count()).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row_no") == F.col("keep.row_no")).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents with one row per distinct text, all columns unchanged; unique rows are not shuffled."""
    hashed = hash_texts(documents, "text-hashes")
    repeats = repeat_filter(hashed)
    rows = possibly_repeated(
        documents.select(F.struct("*").alias("row"), text_sha256("text").alias("text_sha256")), repeats)
    kept = possibly_repeated(hashed, repeats).where("repeated").groupBy("text_sha256").agg(F.max("doc_id").alias("doc_id"))
    # Joined on both columns, the copies of a large group spread over all tasks.
    shared = rows.where("repeated").join(kept, (rows.text_sha256 == kept.text_sha256) & rows.row.doc_id.eqNullSafe(kept.doc_id),
                                         "left_semi")
    return rows.where(~F.col("repeated")).select("row.*").unionByName(
        shared.dropDuplicates(["text_sha256"]).select("row.*"))


def exact_text_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays and the number of copies."""
    return copy_groups(table(spark, tables_dir, "documents"))
