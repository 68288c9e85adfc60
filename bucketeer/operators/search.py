"""Search of stored payloads by their words, through an index written as tables.

``index_payloads`` writes two tables: the distinct payload texts with their store
keys, and for every word the texts that hold it. Later searches read the entries
of the searched words only, and rank texts by how rare the shared words are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketeer.functions.tags import strip_tags
from bucketeer.functions.timeuuid import uuid_instant
from bucketeer.operators.common import top_k_per_group
from bucketeer.operators.keyed import last_write_wins
from bucketeer.operators.tuple_reports import nfc
from bucketeer.session import ship_package

#: Word entries lie in so many folders by the word's hash; a search reads those of its words.
WORD_FOLDERS = 64


def folded_words(text: Column) -> Column:
    """The words of a text in Unicode NFC, lower-cased; white space is Unicode's."""
    return F.filter(F.split(F.lower(text), r"\p{IsWhite_Space}+"), lambda word: word != "")


def word_folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_FOLDERS)).cast("int")


def index_payloads(writes: DataFrame, texts_folder: str, words_folder: str) -> None:
    """Index the payloads of a write log's current rows; null values and payloads without words are left out."""
    spark = writes.sparkSession
    ship_package(spark)
    rows = last_write_wins(writes, value_cols=["value"], count_col=None).where("value is not null").select(
        strip_tags(F.col("value")).alias("payload"), uuid_instant(F.col("interaction_time")).alias("saved_at"))
    # Payloads repeat, so the Unicode normaliser (a Python step) only sees distinct ones.
    payloads = rows.groupBy("payload").agg(F.count(F.lit(1)).alias("keys"), F.max("saved_at").alias("last_saved_at"))
    plain = F.col("payload").rlike(r"^[\x00-\x7F]*\z")
    payloads = payloads.where(plain).unionByName(payloads.where(~plain).withColumn("payload", nfc(F.col("payload"))))
    texts = payloads.withColumn("text", F.array_join(folded_words(F.col("payload")), " ")).where("text <> ''").groupBy("text").agg(
        F.sum("keys").alias("keys"), F.max("last_saved_at").alias("last_saved_at"))
    texts.select(F.sha2("text", 256).alias("text_id"), "*").write.parquet(texts_folder)
    entries = spark.read.parquet(texts_folder).select("text_id", F.explode(F.array_distinct(F.split("text", " "))).alias("word"))
    # Range partitioning on the whole entry divides the list of a frequent word over several files.
    entries.withColumn("folder", word_folder(F.col("word"))).repartitionByRange("folder", "word", "text_id").sortWithinPartitions(
        "folder", "word", "text_id").write.partitionBy("folder").parquet(words_folder)


def search_payloads(spark: SparkSession, texts_folder: str, words_folder: str, phrases: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` texts that best match each phrase: those that share its rarest words, then those under most keys."""
    ship_package(spark)
    asked = spark.createDataFrame([(x,) for x in dict.fromkeys(phrases)], "phrase string").select(
        "phrase", F.explode(F.array_distinct(folded_words(nfc(F.col("phrase"))))).alias("word"))
    asked = asked.withColumn("folder", word_folder(F.col("word")))
    folders = [row.folder for row in asked.select("folder").distinct().collect()]  # WORD_FOLDERS at most
    texts = spark.read.parquet(texts_folder)
    entries = spark.read.schema("text_id string, word string, folder int").parquet(words_folder).where(F.col("folder").isin(folders))
    entries = entries.join(F.broadcast(asked.select("word").distinct()), "word").select("text_id", "word")
    weights = entries.groupBy("word").agg(F.log(F.lit(texts.count()) / F.count(F.lit(1))).alias("weight"))
    weighted = asked.join(weights, "word").select("phrase", "word", "weight")
    scores = entries.join(F.broadcast(weighted), "word").groupBy("phrase", "text_id").agg(
        F.round(F.sum("weight"), 6).alias("score")).where("score > 0")
    found = scores.join(texts, "text_id")
    best = top_k_per_group(found, ["phrase"], [F.desc("score"), F.desc("keys"), F.asc("text")], k, "match_rank", F.col("text_id"))
    return best.select("phrase", "match_rank", "text", "score", "keys", "last_saved_at")
