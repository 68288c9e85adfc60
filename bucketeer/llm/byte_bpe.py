"""Byte-level BPE encoding and decoding of whole texts.

Uses the tiktoken library with a local rank file. Long texts are cut where the
split pattern always starts a new match, before white space that follows other
text, so the pieces encode to the same ids as the whole. Long runs of white
space, which would exhaust the pattern's backtracking, are encoded as the one
match they are. Special tokens don't exist here: their strings are plain text.
Null counts as empty and has no ids.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketeer.llm.common import frees_memory, prepare_python, table

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Texts are encoded in pieces of about so many characters.
PIECE_CHARS = 100_000
#: Unicode white space, as \s in SPLIT_PATTERN.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CUT = re.compile(rf"(?<=[^{SPACE}])[{SPACE}]")
LONG_SPACE = re.compile(rf"[{SPACE}]{{10000,}}")


def read_ranks(path: str) -> bytes:
    """The contents of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


def build_encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[tuple[str, bool]]:
    """Consecutive pieces of a text that encode independently; true marks a piece that is a single match."""
    start = 0
    for run in LONG_SPACE.finditer(text) if len(text) > 10_000 else ():
        # Before other text, the last white-space character belongs to the next match.
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield from ((x, False) for x in _cut(text[start:run.start()], piece_chars))
        yield text[run.start():end], True
        start = end
    yield from ((x, False) for x in _cut(text[start:], piece_chars))


def _cut(text: str, piece_chars: int) -> Iterator[str]:
    start = 0
    while len(text) - start > piece_chars and (cut := CUT.search(text, start + piece_chars)):
        yield text[start:cut.start()]
        start = cut.start()
    if start < len(text):
        yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text."""
    parts = [np.array(encoding._encode_single_piece(piece), np.uint32) if single
             else encoding.encode_to_numpy(piece, disallowed_special=())
             for piece, single in safe_pieces(text)]
    return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, np.uint32), *parts])


def encode(documents: DataFrame, rank_path: str) -> DataFrame:
    """doc_id and token_ids of every document."""
    prepare_python(documents.sparkSession)
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = build_encoding(ranks.value)
        for batch in batches:
            # A few MB of text at a time keep the ids of very long texts from piling up.
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [encode_text(encoding, text or "") for text in part.column(1).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                values = pa.array(np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, values)],
                                                 ["doc_id", "token_ids"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, token_ids array<int>")


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``encoded`` with column ``decoded``: the bytes that token_ids stand for, which need not be valid UTF-8."""
    prepare_python(encoded.sparkSession)
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.arrow_udf("binary")
    @frees_memory
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = build_encoding(ranks.value)
        for ids in batches:
            values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
            yield pa.array([encoding.decode_bytes(values[a:b].tolist()) for a, b in zip(offsets, offsets[1:])],
                           pa.binary())

    return encoded.withColumn("decoded", decoded("token_ids"))


def token_digests(documents: DataFrame, rank_path: str) -> DataFrame:
    """Token count of every document, with SHA-256 of its ids and of the bytes they decode to."""
    return decode(encode(documents, rank_path), rank_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(table(spark, tables_dir, "documents"), os.path.join(folder, RANK_FILE))
