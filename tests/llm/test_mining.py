"""Source divergence, phrase mining and fingerprints against plain versions, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from retainlab.llm import collocations, fingerprints, source_divergence

#: The last columns share their names with columns that the operators add.
DOCS = "doc_id long, text string, lang string, source string, term string, n int, key string, value int, fingerprint string"
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def rows_of(texts):
    langs, sources = ["en", "fr", None, "en", ""], ["a", "b", "c", None, "a"]
    return [(i, t, langs[i % 5], sources[i % 7 % 5], "clash", 1, "clash", 2, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = [f"w{'abcdefghij'[i % 10]}{'klmnop'[i // 10]}" for i in range(60)] + ["Été", "日本語", "x2y", "en", "THE"]
    texts = [None, "", " \n\t", "...", "one", "One two", "a\tb  c", "x" * 3000, "déjà vu \x00 \x1c 日本 🙂"]
    for _ in range(160):
        out = []
        while len(out) < pick.randrange(3, 60):
            out += pick.choice([["New", "York", "city", "hall"], ["of", "the"], [pick.choice(words[:12])], [pick.choice(words)], ["end."], ["new\nline"]])
        texts.append(" ".join(out))
    texts += [texts[20]] * 4 + [texts[20] + " more", texts[21] * 40]
    return [*rows_of(texts), rows_of(texts)[30]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def plain_audit(rows, least, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        mine = {s: c for (l, s), c in counts.items() if l == lang}
        mine_and_all = mine | {None: sum(mine.values(), Counter())}
        total = {s: sum(c[t] for t in kept) for s, c in mine_and_all.items()}
        p = {s: {t: 1 + 10**9 * (c[t] + 5) // (total[s] + 5 * len(kept)) for t in kept} for s, c in mine_and_all.items()}
        for s in mine:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in mine if o != s]
            terms = [(t, p[s][t] - p[None][t]) for t in kept if mine[s][t] and p[s][t] > p[None][t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found[:most])]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(3, 5), (30, 50), (10**6, 50)])
def test_source_distances_equal_a_plain_sum(documents, rows, least, top):
    found = source_divergence.audit_sources(documents, least, top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, least, top)


def test_shares_of_very_large_counts_are_exact(spark):
    n, total, terms = 7 * 10**12 + 3, 9 * 10**12 + 11, 12345
    row = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long").select(source_divergence.share("n", "total", "terms"))
    assert row.first()[0] == 1 + 10**9 * (n + 5) // (total + 5 * terms)


def plain_phrases(rows, least, keep):
    counts, total, out = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        phrases = [p for p, n in f.items() if len(p) > 1 and n >= least]
        inner = {p[i:j] for p in phrases for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]}
        found = []
        for p in set(phrases) - inner:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:keep])]
    return sorted(out)


@pytest.mark.parametrize("least, keep, first_limit", [(3, 10, 4), (2, 5000, 3), (4, 25, 1000)])
def test_phrases_equal_a_count_of_all(documents, rows, least, keep, first_limit):
    found = collocations.mine_phrases(documents, least, keep, first_limit)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, least, keep)


def plain_copies(rows):
    prints = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(len(words) - 2, 1))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    near = [[j for j, y in enumerate(prints) if (x ^ y).bit_count() <= 2] for x in prints]
    group, before = [r[0] for r in rows], None
    while group != before:
        before, group = group, [min(group[j] for j in js) for js in near]
    return sorted((r[0], f"{x:016x}", g) for r, x, g in zip(rows, prints, group))


@pytest.mark.parametrize("crowd", [1000, 1])
def test_near_copies_equal_all_comparisons(documents, rows, crowd):
    assert sorted(map(tuple, fingerprints.near_copies(documents, crowd).collect())) == plain_copies(rows)


def test_links_hold_every_chain_together():
    pick = np.random.default_rng(3)
    flips = np.uint64(1) << pick.integers(0, 64, (300, 3)).astype(np.uint64)
    found = np.unique(np.bitwise_xor.reduce(flips, axis=1) ^ (pick.integers(0, 2, 300).astype(np.uint64) * np.uint64(0xFFFF0000FF)))
    group = list(range(len(found)))
    for a, b in fingerprints.links_within(found):
        assert int(found[a] ^ found[b]).bit_count() <= 2
        group = [group[a] if g == group[b] else g for g in group]
    assert all(group[i] == group[j] for i in range(len(found)) for j in range(i) if int(found[i] ^ found[j]).bit_count() <= 2)


def test_mining_of_empty_tables(nothing):
    assert source_divergence.audit_sources(nothing).count() == 0
    assert collocations.mine_phrases(nothing).count() == 0
    assert fingerprints.near_copies(nothing).count() == 0
