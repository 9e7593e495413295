"""Groups of documents whose sets of word shingles are alike, without pairs.

Two sets link when their Jaccard similarity reaches a limit.  Linked sets differ
in few elements, so a token order that puts one class of shingles first gives
both the same prefix (all of that class) unless a differing element falls into
it.  With more classes than there can be differences, at least one order gives
equal prefixes.  Sets that are chained by such prefixes form candidate groups.

That is done under several independent families of token orders.  Each one
chains only sets that the family before has left together, so sets meet in the
verification, which compares them whole, only if they pass all families.
Nothing depends on how frequent a shingle is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.llm.components import components
from retainlab.llm.store import written
from retainlab.session import ship_library

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Shingles that one verifying task holds, and keys that a task remembers while it reads documents.
_TASK_SHINGLES = 2_000_000
_TASK_KEYS = 1_000_000
#: Sets of a large group that all its blocks have in common.
_COMMON_SETS = 8


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well spread 64-bit hash of each element."""
    x = (x ^ np.uint64(seed * 0x632BE59BD9B4E019 & (1 << 64) - 1)) * np.uint64(0xFF51AFD7ED558CCD)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53)


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, ASCII letters folded to lower case: the sum over its bytes, each mixed with its place."""
    letters = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    blank = _BLANK[letters]
    begins = ~blank
    begins[1:] &= blank[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(letters))
    place[starts[0]:] -= np.repeat(starts, np.diff(starts, append=len(letters)))
    parts = mixed(letters + (place.astype(np.uint64) << np.uint64(8)))
    parts[blank] = 0
    return np.add.reduceat(parts, starts)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words (at most 8); fewer words are one run."""
    words = word_hashes(text) if text else np.zeros(0, np.uint64)
    size = min(size, len(words))
    if not size:
        return words
    sums = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        sums += words[i:len(words) - size + 1 + i] * _FACTORS[i]
    found = np.sort(mixed(sums))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def signature(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else b""


def size_bands(n: int, percent: int) -> list[tuple[int, int]]:
    """Number and greatest size of the two bands that a set of ``n`` belongs to.

    A band spans two neighbouring intervals of sizes, each as long as the
    similarity allows, so two linked sets share a band.
    """
    first, number = 1, 0
    while (last := first * 100 // percent) < n:
        first, number = last + 1, number + 1
    return [(number, last), (number + 1, (last + 1) * 100 // percent)]


def prefixes(shingles: np.ndarray, percent: int, family: int, group: int = 0) -> np.ndarray:
    """Keys of the longest prefixes, one per token order, for both bands; sets of different groups share none.

    Sets that link differ in at most ``(100 - percent) / (100 + percent)`` of
    their summed sizes, and so in at most that many classes.  The classes in which
    they agree have the same rank by length and content in both, so each may leave
    out its shortest prefixes, down to one more than the possible differences.
    """
    spread, keys = mixed(shingles, family + 1), []
    for band, greatest in size_bands(len(shingles), percent):
        differences = 2 * greatest * (100 - percent) // (100 + percent)
        orders = differences * 8 // 5 + 1
        first_class = ((spread >> np.uint64(20)) % np.uint64(orders)).astype(np.int64)
        sums = np.zeros(orders, dtype=np.uint64)
        np.add.at(sums, first_class, mixed(spread, 77))
        classes = np.lexsort((sums, np.bincount(first_class, minlength=orders)))[orders - differences - 1:]
        keys.append(mixed(sums[classes] + classes.astype(np.uint64) * _FACTORS[0] + _FACTORS[1:2] * np.uint64(band), family + 5))
    found = np.concatenate(keys)
    return mixed(found, group) if group else found


def _document_sets(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``node`` and ``mark`` of every document.

    ``node`` is the signature of its set, ``mark`` the first half of that, enough to find candidates.
    """
    names = ["doc_id", "text_hash", "n_shingles", "node", "mark"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), size) for text in batch.column(2)]
            nodes = [signature(shingles) for shingles in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(map(len, found), pa.int64()), pa.array(nodes, pa.binary()),
                pa.array(map(_mark, nodes), pa.int64())], names=names)

    return texts.select("doc_id", "text_hash", "text").mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, node binary, mark long")


def _mark(node: bytes) -> int:
    return int.from_bytes(node[:8], "little", signed=True)


def _prefix_rows(texts: DataFrame, size: int, percent: int, family: int) -> DataFrame:
    """Rows of ``key`` and ``mark`` from ``candidates`` and ``text``; sets that share a key are chained.

    A key is a prefix of the set.  For prefixes that the task has seen before, the
    set and those seen first meet under the set's own mark instead, so a prefix
    that very many documents share leaves one row per task for the shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int] = {}
        done: set[tuple] = set()
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                keys: list[int] = []
                marks: list[int] = []
                for group, text in zip(part.column(0).to_pylist(), part.column(1)):
                    shingles = shingle_set(text.as_py(), size)
                    node = signature(shingles)
                    if not node or (group, node) in done:
                        continue
                    done.add((group, node))
                    mark, before = _mark(node), len(keys)
                    leaders = set()
                    for key in prefixes(shingles, percent, family, group).view(np.int64).tolist():
                        leader = known.setdefault(key, mark)
                        if leader == mark:
                            keys.append(key)
                        else:
                            leaders.add(leader)
                    marks.extend([mark] * (len(keys) - before))
                    if leaders:
                        keys.extend([mark] * (len(leaders) + 1))
                        marks.extend([mark, *leaders])
                if len(known) > _TASK_KEYS:
                    known.clear()
                    done.clear()
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(marks, pa.int64())], names=["key", "mark"])

    return texts.select("candidates", "text").mapInArrow(run, "key long, mark long")


def _chained(rows: DataFrame) -> DataFrame:
    """``mark`` and ``candidates``, for sets that equal keys chain to another one."""
    shared = rows.groupBy("key").agg(F.collect_set("mark").alias("marks")).filter(F.size("marks") > 1)
    edges = shared.select(F.array_min("marks").alias("a"), F.explode("marks").alias("b"))
    return components(edges).select(F.col("node").alias("mark"), F.col("component").alias("candidates"))


def linked(a: int, others: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + others - common)


def link_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first set of its component, by links among the given ones.

    A component grows from a seed.  Its members need comparing only with sets
    not yet reached, and by the triangle inequality only with those whose
    difference from the seed is close enough to their own.
    """
    sizes = np.array([len(s) for s in sets])
    leader, rest = np.arange(len(sets)), np.arange(len(sets))
    shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]

    def common_with_all(one: np.ndarray) -> np.ndarray:
        """By the shingles' lists of sets; unlike sets cost nothing."""
        first, last = np.searchsorted(shingles, one), np.searchsorted(shingles, one, side="right")
        count = last - first
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        return np.bincount(owners[at], minlength=len(sets))

    def common(one: np.ndarray, many: np.ndarray) -> np.ndarray:
        """By search in one set, for a few others."""
        flat = np.concatenate([sets[i] for i in many])
        at = np.minimum(np.searchsorted(one, flat), len(one) - 1)
        return np.add.reduceat((one[at] == flat).astype(np.int64), np.cumsum(sizes[many]) - sizes[many])

    while len(rest):
        seed, rest = rest[0], rest[1:]
        if not len(rest):
            break
        both = common_with_all(sets[seed])[rest]
        away = sizes[seed] + sizes[rest] - 2 * both
        near = linked(sizes[seed], sizes[rest], both, percent)
        queue = sorted(zip(away[near].tolist(), rest[near].tolist()))
        leader[rest[near]] = seed
        rest, away = rest[~near], away[~near]
        while queue and len(rest):
            gap, member = queue.pop()
            allowed = (sizes[member] + sizes[rest]) * (100 - percent) // (100 + percent)
            close = np.flatnonzero(np.abs(away - gap) <= allowed)
            if not len(close):
                continue
            both = common(sets[member], rest[close])
            hit = close[linked(sizes[member], sizes[rest[close]], both, percent)]
            leader[rest[hit]] = seed
            queue = sorted([*queue, *zip(away[hit].tolist(), rest[hit].tolist())]) if len(hit) else queue
            keep = np.ones(len(rest), bool)
            keep[hit] = False
            rest, away = rest[keep], away[keep]
    return leader.tolist()


def _verified(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) that join the linked sets of each task's group; ``texts`` is sorted by group."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(5))):
                group, x, y, node, text = (v.as_py() for v in row)
                shingles = shingle_set(text, size)
                if signature(shingles) == node:
                    yield (group, x, y), node, shingles

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, members in groupby(rows_of(batches), key=lambda r: r[0]):
            sets = {node: shingles for _, node, shingles in members}
            nodes = sorted(sets)
            if len(nodes) > 1:
                first = link_sets([sets[n] for n in nodes], percent)
                edges = [(nodes[f], nodes[i]) for i, f in enumerate(first) if f != i]
                yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], pa.binary()) for k in (0, 1)], names=["a", "b"])

    return texts.mapInArrow(run, "a binary, b binary")


def _group_links(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) that join all linked sets of each candidate group.

    A group too large for one task is dealt into blocks, and a few of its sets
    come to every block.  What links with them, directly or over others, is one
    component after that.  Only the sets outside the group's largest component
    then meet all blocks, so the work on many near copies grows with their number.
    """

    def met(placed: DataFrame) -> DataFrame:
        place = ["candidates", "x", "y"]
        rows = texts.select("node", "text").join(placed.distinct(), "node").select(*place, "node", "text")
        return written(_verified(rows.repartition(*place).sortWithinPartitions(*place), size, percent), "set-links")

    parts = lambda total: F.ceil(F.col(total) / _TASK_SHINGLES).cast("int")
    dealt = lambda into, seed: F.pmod(F.xxhash64(F.lit(seed), "node"), F.col(into)).cast("int")
    all_of = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    picks = [F.min(F.struct(F.xxhash64(F.lit(i), "node"), "node"))["node"] for i in range(_COMMON_SETS)]
    groups = written(members.groupBy("candidates").agg(F.sum("n").alias("total"), F.count("*").alias("members"), F.array(*picks).alias("common"))
                     .filter("members > 1").select("candidates", parts("total").alias("blocks"), "common"), "set-groups")
    placed = members.join(groups, "candidates").select("candidates", "node", "n", "blocks", dealt("blocks", 100).alias("x"))
    large = groups.filter("blocks > 1")
    common = large.select("candidates", "blocks", F.explode("common").alias("node")).select("candidates", all_of("blocks").alias("x"), "node")
    links = met(placed.select("candidates", "x", "node").unionByName(common).withColumn("y", F.lit(0)))
    if large.isEmpty():
        return links

    found = written(placed.filter("blocks > 1").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node")),
                    "large-groups")
    largest = (found.groupBy("candidates", "component").count().groupBy("candidates")
               .agg(F.max(F.struct("count", "component"))["component"].alias("largest")))
    loose = found.join(largest, "candidates").filter("component <> largest")
    shares = loose.groupBy("candidates").agg(F.sum("n").alias("total")).select("candidates", parts("total").alias("shares"))
    everyone = found.join(shares, "candidates").select("candidates", "x", all_of("shares").alias("y"), "node")
    others = loose.join(shares, "candidates").select("candidates", all_of("blocks").alias("x"), dealt("shares", 101).alias("y"), "node")
    return links.unionByName(met(everyone.unionByName(others)))


def similar_documents(documents: DataFrame, size: int = 3, percent: int = 90, families: int = 2) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` in a hundred; fewer words are one shingle.
    ``component_id`` is the smallest ``doc_id`` reachable by links, itself
    included.  A document without a word (null text too) links with nothing.  Rows that
    share a ``doc_id`` are separate documents; a null ``doc_id`` is never the smallest.

    Equal sets are one node from the start.  Prefixes take several times the room
    of the sets' signatures, so they go straight into the shuffle that compares
    them and are never stored; for that the texts are read once more.
    """
    ship_library(documents.sparkSession)
    whole = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.lit(0).cast("long").alias("candidates"), "text")
    sets = written(_document_sets(whole, size), "document-sets")
    nodes = sets.filter("n_shingles > 0").groupBy("node", "mark").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.min(F.struct("doc_id", "text_hash")).alias("holder"))
    chosen = nodes.join(_chained(_prefix_rows(whole, size, percent, 0)), "mark").select(
        "node", "mark", "n", "candidates", F.col("holder.doc_id").alias("id"), F.col("holder.text_hash").alias("hash"))
    # The texts of sets with a possible partner, one for each set, are all that the later steps read.
    same_row = whole["doc_id"].eqNullSafe(chosen["id"]) & (whole["text_hash"] == chosen["hash"])
    texts = written(whole.drop("candidates").join(chosen, same_row).drop("id", "hash"), "candidate-texts")
    groups = texts.select("mark", "candidates").distinct()
    for family in range(1, families):
        groups = _chained(_prefix_rows(texts.drop("candidates").join(groups, "mark"), size, percent, family))
    members = texts.select("node", "mark", "n").distinct().join(groups, "mark")
    reached = components(_group_links(texts, written(members, "set-members"), size, percent))
    smallest = nodes.join(reached, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    # Written, so that the last join can split a set that very many documents share.
    named = written(nodes.join(reached.join(smallest, "component"), "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id")), "set-groups")
    return sets.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_per_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest ``doc_id`` stays.

    Documents without a word all stay.  Of rows that agree in ``doc_id`` and text, one stays.
    """
    groups = similar_documents(documents, size, percent)
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id")).distinct()
    kept = documents.join(first, documents["doc_id"].eqNullSafe(first["first_id"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])
