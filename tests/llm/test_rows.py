"""Corpus operators on vectors and sources against brute-force versions."""

import numpy as np
import pytest

import corpus_pipeline
from rollcall.llm import embeddings, language, mixing, secrets
from rollcall.sources.snapshots import snapshot


@pytest.mark.parametrize("tile", [16, 1024])
def test_vector_groups_match_brute_force(spark, tile):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    rows = [(i * 2, (centres[rng.integers(12)] + rng.normal(size=8) * rng.choice([0, 0.1, 0.3])).astype(float).tolist(), int(rng.integers(3))) for i in range(150)]
    odd = [(1001, None, 1), (1003, [0.0] * 8, 1), (1005, [float("nan")] * 8, 1), (1007, [None] + [1.0] * 7, 1), (1009, rows[0][1], None), (1011, [1.0, 2.0], 1), (1013, [], 0)]
    links = {i: set() for i, *_ in rows + odd}
    for i, v, a in rows:
        for j, w, b in rows:
            if i < j and a == b and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links[i].add(j)
                links[j].add(i)
    root = {i: i for i in links}
    for _ in links:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    found = embeddings.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), tile=tile)
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()} == {i: (len(links[i]), root[i], root[i] == i) for i in links}
    assert max(map(len, links.values())) > 3


def test_mix_keeps_within_a_block(spark):
    weights = {"a": 5, "b": 3, "c": 1, "d": 1, "e": 0}
    rows = [(i, "abcd"[i % 4] if i < 4000 else "e", "clash") for i in range(4010)] + [(5000, None, ""), (None, "a", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot string")
    placed = mixing.mix_sources(docs, weights, block_rows=4).collect()
    assert len(placed) == len(rows)
    slots = {r["slot"]: r["source"] for r in placed if r["slot"] is not None}
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in placed if r["slot"] is not None)
    served = dict.fromkeys("abcd", 0)
    for n in range(1, 400):  # until the first source runs out
        served[slots[n - 1]] += 1
        assert all(abs(served[s] - n * weights[s] / 10) < 1 for s in served)
    assert {r["source"] for r in placed if r["slot"] is None} == {"e", None}
    assert len({(r["slot"], r["place"], r["source"]) for r in placed if r["slot"] is not None}) == 4001
    ordered = mixing.in_mixed_order(docs, weights, block_rows=4)
    assert ordered.columns == docs.columns and ordered.count() == len(rows)
    assert mixing.mix_sources(docs.where("doc_id < 0"), weights).count() == 0
    with pytest.raises(ValueError):
        mixing.one_period({"a": 0.5})


def test_pipeline_result_holds_the_mix(spark, monkeypatch):
    weights = {"a": 3, "b": 1}
    rows = [(i, "ab"[i % 2], f"text {i}") for i in range(400)] + [(7, "b", "same id"), (None, "a", "no id"), (900, "c", "no weight")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(8)
    monkeypatch.setattr(corpus_pipeline.queries, "WEIGHTS", weights)
    mixed = snapshot(corpus_pipeline.mix_to_weights(spark, docs, ""), "mixed")
    found = snapshot(corpus_pipeline.encode_pieces(spark, mixed, ""), "encoded").collect()
    assert len(found) == len(rows)
    placed = sorted((r["slot"], r["place"], r["doc_id"] or 0) for r in found if r["slot"] is not None)
    assert len({p[:2] for p in placed}) == len(placed) == len(rows) - 1
    source = {i: s for i, s, _ in rows if i != 7}
    first = [source.get(i, "a") for _, _, i in placed[: 16 * mixing.BLOCK_ROWS] if i != 7]
    assert abs(first.count("a") - 12 * mixing.BLOCK_ROWS) <= 1


def test_stages_keep_columns_of_any_name(spark):
    names = ["_doc_id", "_secrets", "_place", "a.b", "row", "secrets", "at", "of", "clean", "lang_pred", "back`tick"]
    rows = [(i, f"the thing number {i} has token = 'made-up-value-{i}'", "en", "a", *(f"{n} {i}" for n in names)) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    redacted = secrets.redact(docs)
    assert redacted.columns == docs.columns
    assert sorted(tuple(r)[2:] for r in redacted.collect()) == sorted(r[2:] for r in rows)
    assert all("made-up" not in r["text"] for r in redacted.collect())
    for stage in (language.keep_identified, lambda d: mixing.in_mixed_order(d, {"a": 1})):
        assert stage(docs).columns == docs.columns
        assert sorted(map(tuple, stage(docs).collect())) == rows
