"""Document rules judged together with the host that the documents come from.

A rule on one document is weak evidence.  The share of a host's documents that
fail any rule is stronger, but unreliable for hosts with few documents, so it is
shrunk towards the usual share: a beta prior is fitted to the shares of all
hosts, and each host gets the mean of its posterior.  Hosts above a limit lose
all their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlab.llm.store import written

_BLANKS = "\t\n\x0b\x0c\r"
_SALTS = 32


def text_measures(documents: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the measures of each whole text; a null text has none of anything.

    Words are what spaces, tabs and line ends part.  ``word_chars`` counts their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines
    with a word that equal an earlier line, and ``n_repeat_words`` the words
    inside windows of three that occur twice or more in the text.

    The windows are hashed, and sorting a text's hashes with their positions
    brings equal ones together; all of it happens inside the row.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, _BLANKS, " " * len(_BLANKS)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " " + _BLANKS, "") != "")
    rows = documents.select(
        *keep, words.alias("_words"), lines.alias("_lines"),
        F.length(F.translate(text, " " + _BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"))
    windows = F.slice(F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
                      1, F.greatest(F.size("_words") - 2, F.lit(0)))
    rows = rows.select(*keep, "word_chars", "n_symbols", F.size("_words").cast("long").alias("n_words"),
                       (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                       windows.alias("_windows"))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))

    def repeated(window: Column, k: Column) -> Column:
        near = [F.get("_placed", k + step)["h"].eqNullSafe(window["h"]) for step in (-1, 1)]
        return F.when(near[0] | near[1], window["i"])

    rows = rows.withColumn("_starts", F.array_compact(F.transform("_placed", repeated)))
    inside = F.array_union(F.array_union("_starts", F.transform("_starts", lambda i: i + 1)),
                           F.transform("_starts", lambda i: i + 2))
    return rows.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       F.when(F.col("_placed").isNull(), 0).otherwise(F.size(inside)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def any_rule_failed() -> Column:
    """The rules that count against a host: the base rules, many symbols, and many repeated lines."""
    return (base_failed() | (20 * F.col("n_symbols") > F.col("word_chars"))
            | (10 * F.col("n_dup_lines") > F.col("n_words")))


def host_verdicts(measured: DataFrame, host: str, limit: float) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and ``host_kept``.

    The prior's mean is the share of all documents that fail, and its strength
    follows from how much the hosts' rates vary, weighted by their documents, beyond what chance
    alone gives.  With a single host, or rates that differ by chance only, the
    prior is worth ``1e6`` documents.
    """
    hosts = measured.groupBy(host).agg(F.count("*").alias("host_docs"), F.sum(any_rule_failed().cast("long")).alias("host_failed"))
    totals = hosts.agg(F.sum("host_docs").alias("docs"), (F.sum("host_failed") / F.sum("host_docs")).alias("m"), F.count("*").alias("hosts"),
                       F.sum(F.col("host_failed") * F.col("host_failed") / F.col("host_docs")).alias("squares"))
    noise = F.col("m") * (1 - F.col("m"))
    spread = (F.col("squares") - F.col("docs") * F.col("m") * F.col("m") - F.col("hosts") * noise) / F.col("docs")
    prior = totals.select("m", F.when(spread > noise * 1e-6, F.greatest(noise / spread - 1, F.lit(1.0))).otherwise(1e6).alias("strength"))
    shrunk = (F.col("host_failed") + F.col("m") * F.col("strength")) / (F.col("host_docs") + F.col("strength"))
    return hosts.join(F.broadcast(prior)).select(
        host, "host_docs", "host_failed", shrunk.alias("host_rate"), (shrunk <= limit).alias("host_kept"))


def judge_documents(documents: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """Measures, ``base_failed`` and ``kept`` for every document.

    A document is kept if it passes the base rules and its host's shrunk failure
    rate is at most ``limit``.  A null host is a host of its own; repeated rows
    count once each.  Only ``doc_id``, ``text`` and the host column are read.
    The measures are computed once and written; a host with a large share of
    all documents is spread over salted keys for the join back.
    """
    source = documents.select("doc_id", F.col(host).alias("host"), "text")
    measured = written(text_measures(source, ["doc_id", "host"]), "text-measures")
    salts = F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")
    verdicts = host_verdicts(measured, "host", limit).select("*", salts).withColumnRenamed("host", "judged")
    spread = measured.withColumn("part", F.pmod(F.xxhash64("doc_id", "n_words"), F.lit(_SALTS)).cast("int"))
    return (spread.join(verdicts, F.col("host").eqNullSafe(F.col("judged")) & (F.col("part") == F.col("salt")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed().alias("base_failed"), (~base_failed() & F.col("host_kept")).alias("kept"), "host_rate"))
