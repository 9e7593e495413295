"""Passages of benchmark items inside documents, by Wu-Manber search over words.

Every run of ``window`` consecutive item words is a pattern; an item with fewer
words is one pattern.  The search looks at blocks of two words: a table tells
how far the text can be skipped when a block lies far from the end of every
pattern or in none, blocks that can end a pattern select a bucket of patterns,
and direct comparison of the words confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.session import ship_library

#: ASCII letters become lower case, digits and bytes of other scripts stay, the rest parts words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
              for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


class PatternSearch:
    """Finds many word sequences at once.

    ``patterns`` are tuples of words.  All are searched by their first
    ``shortest`` words, so patterns of very different lengths are better put
    into searches of their own.
    """

    def __init__(self, patterns: Iterable[tuple[bytes, ...]]):
        patterns = list(patterns)
        self.shortest = m = min(map(len, patterns))
        self.block = b = min(2, m)
        self.skip: dict[tuple[bytes, ...], int] = {}
        self.bucket: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = {}
        for p in patterns:
            for end in range(b, m + 1):
                block = p[end - b:end]
                self.skip[block] = min(self.skip.get(block, m), m - end)
            self.bucket.setdefault(p[m - b:m], []).append(p)

    def __call__(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Start and pattern of every occurrence, in order of the starts."""
        m, b, end = self.shortest, self.block, self.shortest
        skip, bucket, default = self.skip.get, self.bucket, self.shortest - self.block + 1
        while end <= len(words):
            block = tuple(words[end - b:end])
            step = skip(block, default)
            if not step:
                start = end - m
                for p in bucket[block]:
                    if tuple(words[start:start + len(p)]) == p:
                        yield start, p
                step = 1
            end += step


class BenchmarkIndex:
    """The patterns of a block of items, and the items that hold each."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int):
        self.items: dict[tuple[bytes, ...], set[str]] = {}
        for item_id, text in items:
            words = words_of(text)
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                self.items.setdefault(tuple(words[i:i + size]), set()).add(str(item_id))
        full = [p for p in self.items if len(p) == window]
        short = [p for p in self.items if len(p) < window]
        self.searches = [PatternSearch(group) for group in (full, short) if group]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of words inside an occurrence (start, end), and the items found."""
        ranges, items = [], set()
        for search in self.searches:
            for start, pattern in search(words):
                items |= self.items[pattern]
                if ranges and ranges[-1][0] <= start <= ranges[-1][1]:
                    ranges[-1] = (ranges[-1][0], max(ranges[-1][1], start + len(pattern)))
                else:
                    ranges.append((start, start + len(pattern)))
        return ranges, items


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as disjoint ranges in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13,
                            items_per_block: int = 5_000) -> DataFrame:
    """Add what each document shares with the benchmark items.

    New columns: ``n_words``, ``n_hit`` (words inside any occurrence),
    ``hit_ranges`` (first word and the word behind the last, disjoint, in order)
    and ``hit_items`` (their ids as strings, sorted).  A null or wordless text has zero
    words and no hits; null or wordless items match nothing.  Columns of
    ``documents`` with these names are replaced, all others kept.  The items are sent to the
    executors in blocks of bounded size, and every block searches all
    documents; rows are never shuffled.
    """
    spark = documents.sparkSession
    ship_library(spark)
    added = "n_words long, n_hit long, hit_ranges array<struct<start:long,end:long>>, hit_items array<string>"
    names = ["n_words", "n_hit", "hit_ranges", "hit_items"]
    out = documents.drop(*names).withColumns({
        "n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"),
        "hit_ranges": F.array().cast("array<struct<start:long,end:long>>"), "hit_items": F.array().cast("array<string>")})
    schema = out.schema

    def searched(index) -> object:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find, at = index.value.find, {name: i for i, name in enumerate(schema.names)}
            for batch in batches:
                n_words, n_hit, hits, items = [], [], [], []
                earlier = zip(batch.column(at["hit_ranges"]).to_pylist(), batch.column(at["hit_items"]).to_pylist())
                for text, (ranges, ids) in zip(batch.column(at["text"]), earlier):
                    words = words_of(text.as_py())
                    new_ranges, new_ids = find(words)
                    ranges = merged([*((r["start"], r["end"]) for r in ranges), *new_ranges])
                    n_words.append(len(words))
                    n_hit.append(sum(end - start for start, end in ranges))
                    hits.append([{"start": start, "end": end} for start, end in ranges])
                    items.append(sorted({*ids, *new_ids}))
                columns = list(batch.columns)
                for name, values in zip(names, (n_words, n_hit, hits, items)):
                    columns[at[name]] = pa.array(values, batch.schema.field(at[name]).type)
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)
        return search

    block: list[tuple[object, str | None]] = []
    blocks = 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == items_per_block:
            out = out.mapInArrow(searched(spark.sparkContext.broadcast(BenchmarkIndex(block, window))), schema)
            block, blocks = [], blocks + 1
    if block or not blocks:
        out = out.mapInArrow(searched(spark.sparkContext.broadcast(BenchmarkIndex(block, window))), schema)
    return out


def is_contaminated(percent: int = 5) -> F.Column:
    """Whether at least ``percent`` in a hundred words of a document lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)


def decontaminate(documents: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    rest = [c for c in documents.columns if c != "text"]
    found = find_benchmark_passages(documents.select("text", F.struct(*rest).alias("rest")), benchmark)
    clean = found.filter(~is_contaminated(percent)).select("text", "rest.*")
    return clean.select(*documents.columns)
