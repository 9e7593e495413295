"""Near copies by SimHash fingerprints, found with a table of distances to reference fingerprints.

Two fingerprints that differ in ``k`` bits have distances to any third one that
differ by at most ``k``.  So distances to many references, computed once for
each fingerprint, tell most unlike pairs apart without comparing them.

The references come in four families around a central one; those of a family
differ from it within their own quarter of the bits.  The distances to a family,
less the distance to the centre, then depend on that quarter alone.  Two differing
bits touch two quarters at most, and leave the distances to two families as they
are: these are keys to join on, and only fingerprints that share one are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlab.llm.components import components
from retainlab.llm.shingle_join import mixed
from retainlab.llm.store import written
from retainlab.session import ship_library

_WORDS, _SEED = 3, 42
_DIFFERENT = 2
_PER_FAMILY = 12
_CENTRE = mixed(np.array([1], dtype=np.uint64))[0]
_QUARTERS = [np.uint64(0xFFFF << 16 * q) for q in range(4)]
_FAMILIES = [_CENTRE ^ (mixed(np.arange(1, _PER_FAMILY + 1, dtype=np.uint64), q + 1) & quarter) for q, quarter in enumerate(_QUARTERS)]
_REFERENCES = np.concatenate([[_CENTRE], *_FAMILIES])
#: Shingles hashed together, and fingerprints with a common key that one task compares.
_TOGETHER = 50_000
_CROWD = 1000


def fingerprint(text: bytes | None) -> int:
    """Bits that are set in over half of the hashes of a text's three-word shingles; 0 without words.

    Letters A to Z count as lower case; fewer words are one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(_WORDS, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    ends, hashed, counts = ends[size - 1:].tolist(), xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _TOGETHER):
        hashes = [hashed(joined[a:b], _SEED) for a, b in zip(starts[at:at + _TOGETHER], ends[at:at + _TOGETHER])]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed number) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


def _distance(reference: np.uint64) -> Column:
    return F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(reference.view(np.int64)))))


def shared_keys(distinct: DataFrame) -> DataFrame:
    """``key`` and ``fingerprint``: the distances to every two families of references."""
    rows = distinct.select("fingerprint", _distance(_CENTRE).alias("centre"))
    rows = rows.select("fingerprint", *[
        F.xxhash64(*[_distance(r) - F.col("centre") for r in family]).alias(f"family{q}") for q, family in enumerate(_FAMILIES)])
    pairs = [F.xxhash64(F.lit(4 * p + q), f"family{p}", f"family{q}") for p, q in combinations(range(4), 2)]
    return rows.select(F.explode(F.array(*pairs)).alias("key"), "fingerprint")


def links_within(found: np.ndarray) -> list[tuple[int, int]]:
    """Links that hold together all given fingerprints with at most two differing bits, directly or over others."""
    table = np.bitwise_count(found[:, None] ^ _REFERENCES[None, :]).astype(np.int8)
    rest, links = np.arange(len(found)), []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.flatnonzero(np.abs(table[rest] - table[one]).max(axis=1) <= _DIFFERENT)
            near = near[np.bitwise_count(found[rest[near]] ^ found[one]) <= _DIFFERENT]
            links.extend((one, other) for other in rest[near].tolist())
            queue.extend(rest[near].tolist())
            rest = np.delete(rest, near)
    return links


def _compared(groups: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column(0):
                found = np.array(members.values, dtype=np.int64)
                for x, y in links_within(found.view(np.uint64)):
                    a.append(found[x])
                    b.append(found[y])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return groups.mapInArrow(run, "a long, b long")


def _crowded(members: DataFrame) -> DataFrame:
    """Links among fingerprints too many for one task, by the points at most one bit away from them.

    Two fingerprints have such a point in common just if they differ in at most
    two bits, and no point can have more than 65 fingerprints around it.
    """
    around = F.array(F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {i})") for i in range(64)])
    points = members.select("fingerprint", F.explode(around).alias("bit")).select(
        F.col("fingerprint").bitwiseXOR(F.col("bit")).alias("point"), "fingerprint")
    return (points.groupBy("point").agg(F.collect_list("fingerprint").alias("near")).filter(F.size("near") > 1)
            .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).filter("a <> b").distinct())


def near_copies(documents: DataFrame, crowd: int = _CROWD) -> DataFrame:
    """``doc_id``, ``fingerprint`` in 16 hexadecimal digits and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most two bits.
    ``component_id`` is the smallest ``doc_id`` reachable by links, itself
    included.  Texts without words, null ones too, have fingerprint zero and link like others.
    Rows that share a ``doc_id`` are separate documents; a null ``doc_id`` is never the smallest.

    More than ``crowd`` fingerprints with one key are not compared with each
    other but linked over common neighbours; the result is the same.
    """
    ship_library(documents.sparkSession)
    found = written(fingerprints(documents), "fingerprints")
    distinct = written(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    keys = written(shared_keys(distinct), "reference-keys")
    # Written, so that a join can split a key with very many fingerprints.
    sizes = written(keys.groupBy("key").count().filter("count > 1"), "key-sizes")
    groups = keys.join(sizes.filter(F.col("count") <= crowd), "key").groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
    crowded = keys.join(sizes.filter(F.col("count") > crowd), "key").select("fingerprint").distinct()
    reached = components(_compared(groups.select("members")).unionByName(_crowded(crowded)))
    members = distinct.join(reached, distinct["fingerprint"] == reached["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = written(members.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return found.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
