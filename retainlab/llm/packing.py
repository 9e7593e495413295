"""Training sequences by power-of-two decomposition of documents.

Every document is cut into pieces whose lengths are powers of two, longest
first: whole sequences of the greatest length, then the binary digits of the
rest.  A piece is a sequence of its own, so no sequence crosses documents and
none needs padding; training draws each batch from one bucket of equal lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.llm.encoding import encoder, read_definition
from retainlab.session import ship_library

_SCHEMA = "doc_id long, start long, length long, doc_tokens long, tokens binary"


def binary_lengths(n: int, longest: int) -> Iterator[int]:
    """Powers of two, none above ``longest``, that add up to ``n``, in falling order."""
    yield from [longest] * (n // longest)
    rest, size = n % longest, longest >> 1
    while size:
        if rest & size:
            yield size
        size >>= 1


def pack(documents: DataFrame, tokenizer_path: str, end_id: int, longest: int = 2048) -> DataFrame:
    """Sequences of all documents, one row each.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, ``length``
    is their number and the bucket, ``start`` the number of the document's ids
    before them.  Each document ends with ``end_id``; a null text counts as
    empty, so that id is all it has.  Repeated rows are packed once each, and
    only ``doc_id`` and ``text`` are read.  There is no shuffle: a row's
    ``sequence_id`` follows from its place in the input.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    ship_library(documents.sparkSession)
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                ids, starts, lengths, totals, tokens = [], [], [], [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    whole = encode(text or "") + end
                    total, at = len(whole) // 4, 0
                    for length in binary_lengths(total, longest):
                        ids.append(doc_id)
                        starts.append(at)
                        lengths.append(length)
                        totals.append(total)
                        tokens.append(whole[4 * at:4 * (at + length)])
                        at += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(totals, pa.int64()), pa.array(tokens, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "tokens"])

    pieces = documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, _SCHEMA)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences with one folder per length, for batches of equal lengths.

    Each task writes its own sequences, one file for each length that it has, so tokens are not shuffled.
    """
    sequences.write.partitionBy("length").parquet(path)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The sequences that ``write_buckets`` wrote; a filter on ``length`` reads that folder only."""
    stored = spark.read.schema(f"{_SCHEMA}, sequence_id long, offset long").parquet(path)
    return stored.select("doc_id", "start", "length", "doc_tokens", "tokens", "sequence_id", "offset")
