"""Language-model scores against a brute-force model. All texts are made up for the tests."""

import random
import zlib
from collections import Counter
from math import log10

import pytest

from rollcall.llm import perplexity, terms

WORDS = [f"w{i}" for i in range(40)]


def rows(seed=1, n=400):
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = [rng.choice(WORDS)]
        for _ in range(rng.randrange(30)):  # what follows a word depends on it
            words.append(WORDS[(WORDS.index(words[-1]) * 7 + min(int(rng.expovariate(0.5)), 39)) % 40] if rng.random() < 0.9 else rng.choice(WORDS))
        texts.append(rng.choice([" ", "\n", " \t "]).join(words).replace("w1", rng.choice(["w1", "W1"])))
    texts += [None, "", " ", f"new{seed} É é", "long " * 3000, "x" * 2000] + [f"rare{i} É" for i in range(30)]
    return [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "no id", "")]


def discounts(counts):
    n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    if not all(n):
        return [0, 0.5, 1, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]]


class BruteForce:
    def __init__(self, texts):
        self.n, self.pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip([None, *t], t))
        self.before = Counter(w for _, w in self.pairs)
        self.d2, self.d1 = discounts(self.pairs.values()), discounts(self.before.values())

    def word(self, w):
        spread = sum(self.d1[min(b, 3)] for b in self.before.values()) / len(self.pairs)
        return (self.before[w] - self.d1[min(self.before[w], 3)]) / len(self.pairs) + spread / (len(self.n) + 1)

    def after(self, v, w):
        if not self.n[v]:
            return self.word(w)
        left = sum(self.d2[min(n, 3)] for (a, _), n in self.pairs.items() if a == v)
        return (self.pairs[v, w] - self.d2[min(self.pairs[v, w], 3)] + left * self.word(w)) / self.n[v]


def test_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(terms, "PART_BYTES", 8000)
    monkeypatch.setattr(perplexity, "COUNT_TOKENS", 1000)
    monkeypatch.setattr(perplexity, "SCORE_BYTES", 3000)
    given = rows()
    tokens = {i: [*(w.decode() for w in (text or "").encode().lower().split()), None] for i, text, _ in given}  # bytes: A-Z only
    held_out = {i: zlib.crc32(str("" if i is None else i).encode()) % 10 == 0 for i in tokens}
    model = BruteForce([t for i, t in tokens.items() if not held_out[i]])
    assert model.d2[1] != 0.5  # pairs are many enough for discounts of their own
    assert abs(sum(model.after("w3", w) for w in [*model.n, "unseen"]) - 1) < 1e-9
    total, words = sum(model.n.values()), len(model.n)
    found = perplexity.score_by_split(spark.createDataFrame(given, "doc_id long, text string, score string").repartition(4)).collect()
    assert len(found) == len(given)
    for row in found:
        own = tokens[row["doc_id"]]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held_out[row["doc_id"]], len(own), sum(model.n[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(sum(log10((model.n[w] + 0.1) / (total + 0.1 * (words + 1))) for w in own))
        if len(own) < 100:
            assert row["score"] == pytest.approx(sum(log10(model.after(v, w)) for v, w in zip([None, *own], own)), rel=1e-6)
    assert sum(r["score"] for r in found if r["held_out"]) > sum(r["base_score"] for r in found if r["held_out"])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert perplexity.score_by_split(none).count() == 0
    found = perplexity.score(spark.createDataFrame([(1, "any text")], "doc_id long, text string"), perplexity.learn(none), "doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in found] == [(3, 0, 0.0, 0.0)]
