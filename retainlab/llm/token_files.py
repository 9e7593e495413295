"""Token ids in ORC files, ordered by document.

ORC stores the ids with its integer run-length encoding, in stripes that tasks
read in parallel.  Row indexes and Bloom filters on ``doc_id`` let a reader that
looks for certain documents skip the rest by metadata alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainlab.llm.encoding import encoder, read_definition
from retainlab.session import ship_library

_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, token_ids array<int>"


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode whole texts and write one row per document in ascending ``doc_id`` order.

    A null text counts as empty; each document ends with ``end_id``.  Texts are
    sorted before they are encoded, so the shuffle carries text and not the
    longer ids.  Rows with an equal ``doc_id`` are ordered by a hash of their
    text and may lie in more than one file; a null ``doc_id`` comes first.
    ``shard`` numbers the files in order and ``shard_start`` counts the ids
    before the document in its file.
    """
    spark = documents.sparkSession
    ship_library(spark)
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))
    end = end_id.to_bytes(4, "little")

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, start = encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                found = [encode(text or "") + end for text in part.column(1).to_pylist()]
                sizes = np.array([len(x) // 4 for x in found], dtype=np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                  pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(found), shard), pa.int32()),
                     pa.array(start + ends[:-1], pa.int64()), pa.array(sizes), tokens],
                    names=["doc_id", "shard", "shard_start", "n_tokens", "token_ids"])
                start += int(ends[-1])

    tie = F.xxhash64("text")
    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie))
    (ordered.mapInArrow(encode_rows, _SCHEMA).write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", "1000")
     .option("orc.stripe.size", str(32 << 20)).option("compression", "zstd").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows, with ``start``: the number of ids of all documents before.

    The totals of the shards, one row per file, give each file its first position.
    """
    rows = spark.read.schema(_SCHEMA).orc(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first")))
    return (rows.join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("first") + F.col("shard_start")).alias("start"), "n_tokens", "token_ids"))


def with_checksum(rows: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<i4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
