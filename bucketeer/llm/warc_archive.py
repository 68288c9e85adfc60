"""A content-addressed archive of WARC records.

``payloads`` holds the bytes of each distinct payload once, under its SHA-256;
``records`` holds each record's exact header. Original records are rebuilt by
joining the two, and every payload is hashed again when read. Of records with
equal payloads of at least REVISIT_BYTES bytes, the one with the largest page_id
is the response and the others are revisits that refer to it; smaller payloads
are always responses. A null html is an empty payload, a null url an empty
target. Of repeated rows with one page_id, one is the response.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketeer.llm.common import join_groups, key_filter, materialise, prepare_python, table
from bucketeer.llm.exact_dedup import possibly_repeated
from bucketeer.session import fresh_folder

REVISIT_BYTES = 1000
#: Records of one payload that one task rebuilds; more are dealt over several.
RECORDS_PER_PART = 20_000

HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Archive(NamedTuple):
    payloads: str
    records: str


def write_archive(pages: DataFrame, folder: str, fetched_at: str = "1970-01-01T00:00:00Z") -> Archive:
    """Write one record per row of ``pages`` (page_id, url, html) into new tables below ``folder``."""
    prepare_python(pages.sparkSession)
    archive = Archive(os.path.join(folder, "payloads"), os.path.join(folder, "records"))
    content = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    content = content.withColumn("text_sha256", F.sha2("payload", 256))
    entries = materialise(content.select(
        "page_id", "url", "text_sha256", F.sha1("payload").alias("sha1"), F.length("payload").cast("long").alias("n_bytes"),
        F.monotonically_increasing_id().alias("row_no")), "archive-entries")
    total = entries.count()
    groups = entries.groupBy("text_sha256").agg(F.max(F.struct("page_id", "row_no")).alias("last"),
                                                F.count(F.lit(1)).alias("copies"))

    # A payload whose hash no other row may share is written where it is read; only the others are moved.
    repeats = key_filter(entries.select(F.xxhash64("text_sha256")), total, repeated=True)
    marked = possibly_repeated(content, repeats)
    unique = marked.where(~F.col("repeated")).select("text_sha256", "payload", F.lit(1).cast("long").alias("copies"))
    last = groups.select(F.col("text_sha256").alias("sha256"), F.col("last.page_id").alias("last_id"), "copies")
    shared = marked.where("repeated").join(
        last, (F.col("text_sha256") == F.col("sha256")) & F.col("page_id").eqNullSafe(F.col("last_id"))).dropDuplicates(["text_sha256"])
    unique.unionByName(shared.select("text_sha256", "payload", "copies")).write.parquet(archive.payloads)

    grouped = join_groups(entries, groups, "text_sha256", "copies", total)
    revisit = (F.col("n_bytes") >= REVISIT_BYTES) & (F.col("row_no") != F.col("last.row_no"))
    grouped.select("text_sha256", "copies", header(revisit, fetched_at).alias("header")).write.parquet(archive.records)
    return archive


def header(revisit, fetched_at: str):
    """The header of a record, up to where its payload begins."""
    target = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    def line(name: str, *value):
        return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))

    def record_id(page_id: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    block = F.when(revisit, F.lit(0)).otherwise(F.col("n_bytes")) + len(HTTP_HEADER)
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id("page_id")), line("WARC-Date", F.lit(fetched_at)), line("WARC-Target-URI", target),
        line("WARC-Payload-Digest", F.lit("sha1:"), "sha1"),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_id("last.page_id")), line("WARC-Profile", F.lit(REVISIT_PROFILE))))
        .otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", block.cast("string")),
        F.lit("\r\n"), F.lit(HTTP_HEADER))


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """header, payload and sha256 of every record; a revisit comes with the payload it refers to."""
    parts = F.ceil(F.col("copies") / RECORDS_PER_PART).cast("int")
    records = spark.read.parquet(archive.records).withColumn("part", F.pmod(F.xxhash64("header"), parts).cast("int"))
    payloads = spark.read.parquet(archive.payloads).select(
        "text_sha256", "payload", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    return records.join(payloads, ["text_sha256", "part"]).select(
        "header", "payload", F.col("text_sha256").alias("sha256"))


def record_bytes(records: DataFrame) -> DataFrame:
    """The original WARC records, ready to be written one after another into a file."""
    block = F.when(F.col("header").contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    return records.select(F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")).alias("record"))


def describe_records(records: DataFrame) -> DataFrame:
    """What the records say, with size and SHA-1 of the payload as it was read.

    A payload that doesn't hash to its address fails the job.
    """
    def field(pattern: str):
        # Line breaks in a url are escaped, so it can't imitate a header line.
        return F.regexp_extract("header", pattern, 1)

    sound = F.when(F.sha2("payload", 256) == F.col("sha256"), F.sha1("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))))
    number = F.nullif(field(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>"), F.lit("")).cast("long")
    return records.select(
        F.nullif(field(r"\r\nWARC-Record-ID: <urn:page:(-?\d+)>"), F.lit("")).cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"), sound.alias("payload_digest"),
        field(r"\r\nWARC-Type: (\w+)").alias("record_type"), number.alias("refers_to"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page into a new archive, then read all records back."""
    archive = write_archive(table(spark, tables_dir, "pages"), fresh_folder(spark, "archive"))
    return describe_records(read_archive(spark, archive))
