"""The word sequences of each language that occur together far more often than by chance.

A phrase scores by how much more frequent it is than its two parts predict, at
the worst place to cut it.  It can't score more than ``1000 * n / f`` with ``f``
the count of any part that it starts or ends with, ``n`` being all words of the
language.  So phrases grow best first: from the words with the smallest counts,
which allow the highest scores, up to a limit.  The scores found there tell how
far the limit must rise until no other phrase can enter the list.

Counts are exact.  What is worth counting is looked up in bit tables of a fixed
size, filled by hashes: a wrong hit costs a little work and never a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainlab.llm.shingle_join import mixed
from retainlab.llm.store import written
from retainlab.session import ship_library

#: ASCII letters become lower case, a tab a blank, and what ends a piece of text a line feed.
_FOLD = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_LONGEST = 5
#: Bytes of text that a task looks at together, and the size of a bit table.
_CHUNK = 3_000_000
_TABLE_BITS = 26
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_ROWS = "lang string, phrase binary, size int, key long, n long"


class BitTable(NamedTuple):
    """A set of hashed keys that may hold a few more than were put in."""

    bits: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys & np.uint64((1 << _TABLE_BITS) - 1)
        return (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def bit_table(rows: DataFrame) -> BitTable:
    """A table of the column ``key``, put together by Spark in blocks of 4 kB; at most 8 MB in all."""
    blocks = rows.groupBy(F.expr(f"shiftright(key & {(1 << _TABLE_BITS) - 1}, 15)").alias("block")).agg(
        F.bitmap_construct_agg(F.expr("key & 32767")).alias("bits"))
    table = np.zeros(1 << _TABLE_BITS - 3, dtype=np.uint8)
    for block, bits in blocks.toLocalIterator():
        table[block << 12:(block + 1) << 12] = np.frombuffer(bits, dtype=np.uint8)
    return BitTable(table)


def word_keys(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, eight bytes at a time; ``letters`` has eight spare bytes at its end."""
    eights = np.ndarray((len(letters) - 7,), dtype="<u8", buffer=letters, strides=(1,))
    sizes = ends - starts
    keys, rest, done = mixed(sizes.astype(np.uint64)), np.arange(len(starts)), 0
    while len(rest):
        left = sizes[rest] - done
        keys[rest] = mixed(keys[rest] ^ (eights[starts[rest] + done] & _MASKS[np.minimum(left, 8)]))
        done += 8
        rest = rest[left > 8]
    return keys


class Words(NamedTuple):
    """The words of many texts: where they lie, their language, key and the piece of text they belong to."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lang: np.ndarray
    piece: np.ndarray
    keys: np.ndarray

    def phrases(self, size: int, valid: np.ndarray, keys: np.ndarray, langs: pa.Array) -> pa.RecordBatch:
        """Distinct phrases of ``size`` words, with counts, among those that start where ``valid`` says."""
        at = np.flatnonzero(valid)
        found, first, n = np.unique(keys[at], return_index=True, return_counts=True)
        at = at[first]
        begin, end = self.starts[at], self.ends[at + size - 1]
        offsets = np.concatenate([[0], np.cumsum(end - begin)])
        text = self.letters[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], end - begin)]
        phrases = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text)])
        return pa.RecordBatch.from_arrays(
            [langs.take(pa.array(self.lang[at])), phrases, pa.array(np.full(len(at), size, np.int32)),
             pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "phrase", "size", "key", "n"])


def words_of(texts: list[bytes], langs: np.ndarray, lang_keys: np.ndarray) -> Words:
    """Folded texts in one row of bytes, words parted by single blanks and pieces by line feeds."""
    folded = []
    for text in texts:
        text = text.translate(_FOLD)
        while b"  " in text:
            text = text.replace(b"  ", b" ")
        folded.append(text)
    letters = np.frombuffer(b"\n".join([*folded, b"       "]), dtype=np.uint8)
    breaks = letters == 10
    inside = np.concatenate([[False], ~breaks & (letters != 32), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    document = np.searchsorted(np.cumsum([len(t) + 1 for t in folded]), starts, side="right")
    lang = langs[document]
    return Words(letters, starts, ends, lang, np.searchsorted(np.flatnonzero(breaks), starts), joined(lang_keys[lang], word_keys(letters, starts, ends)))


def _counted(documents: DataFrame, choose) -> DataFrame:
    """``lang``, ``phrase``, ``size``, ``key`` and ``n`` of the phrases that ``choose`` finds in chunks of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, int] = {}
        seeds: list[int] = []

        def found(texts: list[bytes], langs: list[int]) -> Iterator[pa.RecordBatch]:
            words = words_of(texts, np.array(langs, dtype=np.int64), np.array(seeds, dtype=np.uint64))
            if len(words.starts):
                names = pa.array(list(numbers), pa.string())
                for size, valid, keys in choose(words):
                    yield words.phrases(size, valid, keys, names)

        texts, langs, held = [], [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if lang not in numbers:
                    numbers[lang] = len(numbers)
                    name = np.frombuffer(lang.encode() + bytes(8), dtype=np.uint8)
                    seeds.append(int(word_keys(name, np.array([0]), np.array([len(name) - 8]))[0]))
                texts.append(text.as_py() or b"")
                langs.append(numbers[lang])
                held += len(texts[-1])
                if held > _CHUNK:
                    yield from found(texts, langs)
                    texts, langs, held = [], [], 0
        yield from found(texts, langs)

    rows = documents.mapInArrow(run, _ROWS)
    return rows.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.min("key").alias("key"), F.sum("n").alias("n"))


def _every_word(words: Words) -> Iterator[tuple]:
    yield 1, np.ones(len(words.keys), bool), words.keys


class Growth(NamedTuple):
    """Which words may be part of a phrase, and which start or end those of this round and of the rounds before."""

    frequent: BitTable
    grown: BitTable
    before: BitTable | None

    def ends(self, words: Words, size: int) -> np.ndarray:
        """Phrases of ``size`` words with an end among the grown words, unless an earlier round has counted them."""
        pick = lambda table: (inner := table.has(words.keys))[:len(inner) - size + 1] | inner[size - 1:]
        return pick(self.grown) & ~pick(self.before) if self.before else pick(self.grown)

    def neighbours(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word and the next may be in one phrase, and the key of both."""
        frequent = self.frequent.has(words.keys)
        return frequent[1:] & frequent[:-1] & (words.piece[1:] == words.piece[:-1]), joined(words.keys[:-1], words.keys[1:])


def joined(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(3) + then, 11)


def _pairs(growth) -> object:
    def choose(words: Words) -> Iterator[tuple]:
        if len(words.keys) > 1:
            together, keys = growth.value.neighbours(words)
            yield 2, together & growth.value.ends(words, 2), keys

    return choose


def _longer(growth, frequent_pairs) -> object:
    def choose(words: Words) -> Iterator[tuple]:
        if len(words.keys) < 3:
            return
        together, keys = growth.value.neighbours(words)
        grown = growth.value.grown.has(words.keys)
        # Pairs without a grown end have not been counted and may be frequent.
        together &= frequent_pairs.value.has(keys) | ~(grown[1:] | grown[:-1])
        valid = together
        for size in range(3, min(_LONGEST, len(words.keys)) + 1):
            valid = valid[:-1] & together[size - 2:]
            keys = joined(keys[:-1], words.keys[size - 1:])
            yield size, valid & growth.value.ends(words, size), keys

    return choose


def _part(words: str) -> Column:
    return F.expr(f"substring_index(phrase, ' ', {words})")


def scored(phrases: DataFrame, totals: DataFrame, keep: int) -> DataFrame:
    """The best ``keep`` phrases of each language among those whose ends lie within its ``limit``.

    ``phrases`` holds every frequent phrase with such an end, so all parts of
    these phrases are there, and all phrases that are longer by one word.
    """
    whole = phrases.filter("size > 1").join(totals, "lang").select("lang", "phrase", "size", F.col("n").alias("a"), "total", "limit")
    cuts = whole.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).withColumns({"left": _part("k"), "right": _part("k - size")})
    counts = phrases.select("lang", "phrase", "n")
    parted = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", F.expr("(cast(1000 * a as decimal(18, 0)) * cast(total as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")))
    worst = (parted.groupBy("lang", "phrase", "size", "a", "total", "limit")
             .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.max(F.when(F.col("k") == 1, F.col("l"))).alias("first"),
                  F.max(F.when(F.col("k") == F.col("size") - 1, F.col("r"))).alias("last"))
             .filter("first <= limit and last <= limit"))
    shorter = whole.filter("size > 2").select("lang", F.explode(F.array(_part("size - 1"), _part("1 - size"))).alias("phrase"), "a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (worst.join(shorter, ["lang", "phrase", "a"], "left_anti")
            .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
            .withColumn("rank", rank).filter(F.col("rank") <= keep)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def mine_phrases(documents: DataFrame, least: int = 100, keep: int = 2000, first_limit: int = 1000) -> DataFrame:
    """The ``keep`` best phrases of two to five words of each language.

    Words are parted by blanks and tabs, phrases end at punctuation and line
    ends.  ``a`` counts a phrase, which must occur ``least`` times; ``l`` and
    ``r`` count its parts at the cut with the lowest ``score``, ``n`` all words
    of the language.  A phrase that never occurs outside one longer phrase of up to five words is
    left out.  Ties go by ``a``, then by the phrase.  A null language is
    ``und``; null and empty texts have no words.

    ``first_limit`` is the greatest count of the words that phrases start or end
    with in the first round; it has no effect on the result.
    """
    spark = documents.sparkSession
    ship_library(spark)
    send = spark.sparkContext.broadcast
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary"))
    words = written(_counted(texts, _every_word), "word-counts")
    phrases = frequent = words.filter(F.col("n") >= least)
    totals = {r.lang: r for r in words.groupBy("lang").agg(F.sum("n").alias("n"), F.max("n").alias("most")).collect()}
    limits = {lang: first_limit for lang in totals}
    word_table, before = bit_table(frequent), None
    while True:
        known = spark.createDataFrame([(lang, r.n, limits[lang]) for lang, r in totals.items()], "lang string, total long, limit long")
        grown = bit_table(frequent.join(F.broadcast(known), "lang").filter("n <= limit"))
        growth = send(Growth(word_table, grown, before))
        phrases = phrases.unionByName(written(_counted(texts, _pairs(growth)).filter(F.col("n") >= least), "phrases"))
        pairs = send(bit_table(phrases.filter("size = 2")))
        phrases = phrases.unionByName(written(_counted(texts, _longer(growth, pairs)).filter(F.col("n") >= least), "phrases"))
        best = written(scored(phrases, F.broadcast(known), keep), "best-phrases")
        last = {r.lang: r.score for r in best.filter(F.col("rank") == keep).select("lang", "score").collect()}
        # Other phrases start or end with a word above the limit; they can't pass this score.
        unsettled = [lang for lang, r in totals.items() if r.most > limits[lang] and last.get(lang, 0) <= 1000 * r.n // (limits[lang] + 1)]
        if not unsettled:
            return best
        for lang in unsettled:
            limits[lang] = 1000 * totals[lang].n // last[lang] if last.get(lang) else totals[lang].most
        before = grown
