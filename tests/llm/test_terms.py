"""Operators that count terms, against brute-force versions. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from rollcall.llm import divergence, retrieval, terms

SCHEMA = "source string, doc_id long, text string, lang string, term string, n long, rank int"
ODD = [None, "", "12 34", "É É é Ünï", "a" * 5000, "und und, und", "x\ty\nz " * 400]


def made_up(seed: int, n: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    words = ["the", "The", "of", "w1", "É", "naïve", "a-b", "日本"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 60))) for _ in range(n)] + ODD
    return [(rng.choice(["s1", "s2", "S1", None, "é"]), i if i != 7 else None, text, rng.choice(["en", "de", None]), "clash", 1, 1) for i, text in enumerate(texts)] + [("only", 5000, "rare words", "xx", "", 0, 0), ("other", 5001, "none", "xx", "", 0, 0)]


def expected_divergence(rows, top):
    word, groups, documents = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), {}, {}
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for source, _, text, lang, *_ in rows:
        found = word.findall((text or "").translate(lower))
        groups.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
        documents.setdefault(lang or "", Counter()).update(set(found))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 1) // (total + len(kept)) for t in kept}

        p, q = {s: shares(n) for s, n in sources.items()}, shares(sum(sources.values(), Counter()))
        value = lambda a, b: (a - b) * (a - b) // b
        for s in sources:
            pairs = [(-sum(value(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            above = [(-value(p[s][t], q[t]), t.encode(), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(above)[:top])):
                out |= {(lang, s, part, item, -v, i + 1) for i, (v, _, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("top", [5, 200])
def test_divergence_matches_brute_force(spark, monkeypatch, top):
    monkeypatch.setattr(divergence, "FLUSH", 50)
    monkeypatch.setattr(terms, "PART_BYTES", 1000)
    rows = made_up(1)
    found = divergence.compare_sources(spark.createDataFrame(rows + rows[:20], SCHEMA).repartition(5), top=top).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == expected_divergence(rows + rows[:20], top)


def test_shares_are_exact_beyond_64_bits():
    import numpy as np

    count, total = np.array([1, 7 * 10**14, 8 * 10**15]), np.array([8 * 10**15, 7 * 10**14 + 3, 8 * 10**15])
    assert divergence.share(count, total).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(count, total)]


def expected_ranking(docs, queries, k):
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    tokens = [(i, word.findall((text or "").translate(lower))) for _, i, text, *_ in docs]
    n_docs, n_all = sum(bool(t) for _, t in tokens), sum(len(t) for _, t in tokens)
    df = Counter(w for _, t in tokens for w in set(t))
    out = set()
    for item, text in queries:
        scores = []
        for i, t in tokens:
            m, tf = 100 - 25 + 25 * len(t) * n_docs // n_all, Counter(t)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 12 * m)) for w in word.findall((text or "").translate(lower)))
            scores += [(-score, -1 if i is None else i)] if score > 0 else []
        out |= {(item, rank + 1, None if i < 0 else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("block", [50, 1 << 21])
def test_search_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(retrieval, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(retrieval, "FIRST_READ", 2)
    monkeypatch.setattr(retrieval, "QUERY_CHARS", 400)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rows = made_up(2)
    docs = rows + [(None, 9000 + i, rows[i][2], None, "", 0, 0) for i in range(40)]  # copies tie with the first ones
    queries = [(i, row[2]) for i, row in enumerate(made_up(3, 12))] + [(90, "nowhere"), (91, "the the w1 W1")]
    found = retrieval.search(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(queries, "item_id long, text string")).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {tuple(r) for r in found} == expected_ranking(docs, queries, 20)
    assert len(found) == len({tuple(r) for r in found}) > 200


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert divergence.compare_sources(none).count() == 0
    query = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert retrieval.search(none, query).count() == 0 == retrieval.search(query.withColumnRenamed("item_id", "doc_id"), query.limit(0)).count()


def test_long_texts_are_split_in_slices(monkeypatch):
    monkeypatch.setattr(terms, "SLICE_BYTES", 10)
    text = ("ab cde " * 50 + "x" * 40 + " é,end").encode()
    assert [w for words in terms.split(text, divergence.LETTERS) for w in words] == text.replace(b",", b" ").split()
