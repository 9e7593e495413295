"""How far the sources of a language differ in the words they use.

Every term of a language's vocabulary has a share in each source, and the
distance between two sources is the sum of the differences of these shares.  A
share depends on the term's count alone, so terms are kept as bitmaps, one for
each source and count: the intersection of two bitmaps tells how many terms have
this pair of counts, and all of them differ by the same amount.  Terms that a
source lacks are the complement of its other bitmaps.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainlab.llm.store import written
from retainlab.session import ship_library

#: Letters of ASCII become lower case, bytes of other scripts stay, all else parts terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: A share is counted in billionths, with this many occurrences added to every term.
_SCALE, _ADDED = 1_000_000_000, 5
_GROUP = ["lang", "source"]
#: Terms that a task counts before it passes them on, and cells of the distance tables it holds.
_TASK_TERMS = 400_000
_TASK_CELLS = 4_000_000
#: Rows of bitmaps compared at once, and sources whose distances lie in one table.
_BLOCK = 512
_TABLE_SOURCES = 256


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` occurrences and ``docs`` documents; null texts have no terms."""

    def rows(counts: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (terms, docs) in counts.items():
            n = len(terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(terms), pa.binary()),
                 pa.array(terms.values(), pa.int64()), pa.array([docs[t] for t in terms], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = (text.as_py() or b"").translate(_FOLD).split()
                terms, docs = counts[lang, source]
                terms.update(words)
                docs.update(set(words))
            if sum(len(terms) for terms, _ in counts.values()) > _TASK_TERMS:
                yield from rows(counts)
                counts.clear()
        yield from rows(counts)

    found = documents.select(*_GROUP, F.col("text").cast("binary")).mapInArrow(
        run, "lang string, source string, term binary, n long, docs long")
    return found.groupBy(*_GROUP, F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str, vocabulary: str) -> Column:
    """A term's share of all occurrences in billionths, plus one; whole numbers of any size are divided exactly."""
    wide = "decimal(20, 0)"
    return F.expr(f"1 + (cast({_SCALE} as {wide}) * cast({count} + {_ADDED} as {wide})) div cast({total} + {_ADDED} * {vocabulary} as {wide})")


def _bitmaps(kept: DataFrame, vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``source``, ``p`` and ``bits``: which of 64 terms have this share in the source.

    Every source has each term of a word in exactly one of its bitmaps.
    """
    bit = F.expr("shiftleft(1L, cast(term_id & 63 as int))")
    levels = kept.groupBy(*_GROUP, "word", "n").agg(F.bit_or(bit).alias("bits"))
    seen = levels.groupBy(*_GROUP, "word").agg(F.bit_or("bits").alias("seen"))
    words = vocabulary.groupBy("lang", "word").agg(F.bit_or(bit).alias("all_bits"))
    absent = (words.join(groups, "lang").join(seen, [*_GROUP, "word"], "left")
              .select(*_GROUP, "word", "total", "terms", F.lit(0).cast("long").alias("n"),
                      F.expr("all_bits & ~coalesce(seen, 0L)").alias("bits")).filter("bits <> 0"))
    present = levels.join(groups, _GROUP).select(*_GROUP, "word", "total", "terms", "n", "bits")
    return present.unionByName(absent).select("lang", "word", "source", share("n", "total", "terms").alias("p"), "bits")


def word_distances(owner: np.ndarray, p: np.ndarray, bits: np.ndarray, first: int, last: int) -> np.ndarray:
    """Summed differences over up to 64 terms, for the sources from ``first`` to before ``last`` against all.

    ``owner`` numbers the sources in ascending order; ``p`` and ``bits`` are their bitmaps' shares and terms.
    """
    starts = np.searchsorted(owner, np.arange(owner[-1] + 1))
    begin, end = np.searchsorted(owner, [first, last])
    found = np.zeros((last - first, len(starts)), dtype=np.int64)
    for at in range(begin, end, _BLOCK):
        rows = slice(at, min(at + _BLOCK, end))
        common = np.bitwise_count(bits[rows, None] & bits[None, :]).astype(np.int64)
        common *= np.abs(p[rows, None] - p[None, :])
        np.add.at(found, owner[rows] - first, np.add.reduceat(common, starts, axis=1))
    return found


def source_distances(bitmaps: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` for every two sources of a language, in both directions."""

    def words_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """All bitmaps of one word after another; the rows come sorted."""
        key, held = None, []
        for batch in batches:
            lang, word = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            cuts = [0, *[i for i in range(1, len(lang)) if word[i] != word[i - 1] or lang[i] != lang[i - 1]], len(lang)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a < b:
                    if held and key != (lang[a], word[a]):
                        yield key[0], pa.Table.from_batches(held)
                        held = []
                    key = lang[a], word[a]
                    held.append(batch.slice(a, b - a))
        if held:
            yield key[0], pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, np.ndarray] = {}
        tables: dict[tuple[str, int], np.ndarray] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, first), table in tables.items():
                for k, values in enumerate(table):
                    mine, others = names[lang][first + k], names[lang]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(others)), pa.array([mine] * len(others), pa.string()), pa.array(others, pa.string()),
                         pa.array(values)], names=["lang", "source", "item", "value"])

        for lang, rest in words_in(batches):
            sources, owner = np.unique(np.array(rest.column(2).to_pylist(), dtype=object), return_inverse=True)
            order = np.argsort(owner, kind="stable")
            p, bits = rest.column(3).to_numpy()[order], rest.column(4).to_numpy()[order].view(np.uint64)
            names[lang] = sources
            for first in range(0, len(sources), _TABLE_SOURCES):
                found = word_distances(owner[order], p, bits, first, min(first + _TABLE_SOURCES, len(sources)))
                tables[lang, first] = tables.get((lang, first), 0) + found
                if sum(t.size for t in tables.values()) > _TASK_CELLS:
                    yield from rows()
                    tables.clear()
        yield from rows()

    dealt = bitmaps.repartition("lang", "word").sortWithinPartitions("lang", "word")
    return (dealt.mapInArrow(run, "lang string, source string, item string, value long")
            .filter("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(documents: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark a source.

    The vocabulary of a language holds the terms in at least ``least_documents``
    of its documents.  Rows with ``part`` ``pair`` give for each source every
    other source as ``item``, with the summed difference of shares as ``value``;
    rows with ``part`` ``term`` give the ``top_terms`` terms whose share exceeds
    that of the whole language by most.  ``rank`` counts from 1 by falling
    value, ties by item.  Null languages and sources count as empty names; a
    language without a vocabulary has pairs with value 0 and no terms.
    """
    spark = documents.sparkSession
    ship_library(spark)
    named = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    counts = written(term_counts(named), "term-counts")
    # Terms are numbered by frequency, so that the 64 terms of a word have few different counts in a source.
    vocabulary = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                  .filter(F.col("docs") >= least_documents).drop("docs")
                  .repartitionByRange("lang", "lang_n", "term").sortWithinPartitions("lang", "lang_n", "term")
                  .withColumn("term_id", F.monotonically_increasing_id()).withColumn("word", F.expr("shiftright(term_id, 6)")))
    vocabulary = written(vocabulary, "vocabulary")
    kept = written(counts.drop("docs").join(vocabulary, ["lang", "term"]), "kept-terms")
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = (named.select(*_GROUP).distinct().join(kept.groupBy(*_GROUP).agg(F.sum("n").alias("total")), _GROUP, "left")
              .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"]))
    groups = written(groups, "source-totals")

    distances = source_distances(_bitmaps(kept, vocabulary, groups.filter("terms > 0")))
    pairs = (groups.select(*_GROUP).join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
             .join(distances, ["lang", "source", "item"], "left").fillna(0, ["value"]))
    marking = (kept.join(groups, _GROUP)
               .select(*_GROUP, F.col("term").alias("item"), share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q"))
               .filter("p > q").select(*_GROUP, "item", (F.col("p") - F.col("q")).alias("value")))
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = lambda rows, part: rows.withColumns({"part": F.lit(part), "rank": F.row_number().over(order)})
    return (ranked(pairs, "pair").select(columns)
            .unionByName(ranked(marking, "term").filter(F.col("rank") <= top_terms).select(columns)))
