"""Operators against brute-force versions on small rows built here."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollcall import session
from rollcall.operators.clustering import spelling_clusters
from rollcall.operators.duplicates import deduplicate, number_copies
from rollcall.operators.keys import consecutive_ids
from rollcall.operators.mutations import backfill, delete_where, update_where
from rollcall.operators.ordered import row_number_by_key, running_sum_by_key

NAMES = st.sampled_from(["Acme", "acme", "Ácme", " Acme", "Bolt", "bolt ", None])
VALUES = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
ROWS = st.lists(st.tuples(NAMES, NAMES, VALUES), min_size=0, max_size=25)
SCHEMA = "a string, b string, v int"


def fold(s):
    import unicodedata

    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn").lower()


@settings(max_examples=12, deadline=None)
@given(rows=ROWS)
def test_number_copies_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in number_copies(df).collect()), key=repr)
    groups = {}
    for r in rows:
        groups.setdefault((fold(r[0]), fold(r[1]), r[2]), []).append(r)
    expected = []
    for members in groups.values():
        ordered = sorted(members, key=lambda r: tuple((x is not None, x) for x in r))
        expected += [(*r, i) for i, r in enumerate(ordered, 1)]
    assert got == sorted(expected, key=repr)


@settings(max_examples=12, deadline=None)
@given(rows=ROWS)
def test_deduplicate_is_idempotent_and_keeps_one_per_group(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    with session.settings(spark, session.COLLATED_HASHES):
        once = deduplicate(df)
        twice = deduplicate(once)
        assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
        assert once.count() == len({(fold(a), fold(b), v) for a, b, v in rows})


@settings(max_examples=12, deadline=None)
@given(rows=ROWS)
def test_updates_keep_rows_and_deletes_partition_them(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    pred = F.col("v") > 0
    assert update_where(df, "v", F.lit(9), pred).count() == len(rows)
    kept = delete_where(df, pred).count()
    removed = df.where(pred).count()
    assert kept + removed == len(rows)


@settings(max_examples=12, deadline=None)
@given(rows=ROWS)
def test_backfill_never_changes_a_value(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    filled = backfill(df, "b", ["a"])
    assert filled.count() == len(rows)
    before = sorted((r for r in rows if r[1] is not None), key=repr)
    after = sorted((tuple(r) for r in filled.collect() if r.b is not None), key=repr)
    assert all(r in after for r in before)


def test_consecutive_ids_match_a_global_row_number(spark):
    random.seed(7)
    rows = [(random.choice([None, 1, 2, 3]), random.choice(["x", "y", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, s string")
    order = [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first()]
    got = consecutive_ids(df, order, "id", start=100, partitions=5)
    ids = sorted(r.id for r in got.collect())
    assert ids == list(range(101, 601))
    brute = df.withColumn("id", F.row_number().over(Window.orderBy(*order)) + 100)
    assert sorted(map(tuple, got.select("id", "k", "s").collect()), key=repr) == sorted(
        map(tuple, brute.select("id", "k", "s").collect()), key=repr
    )


def test_bucketed_running_sum_and_row_number_match_windows(spark):
    random.seed(3)
    rows = [(random.choice(["F", "f", "M", None]), random.randint(1, 300), random.choice([None, 5, 10])) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, id long, v int")
    g = F.collate("g", "UNICODE_CI_AI")
    got = running_sum_by_key(df, [g], "id", "v", "total", bucket_width=16)
    w = Window.partitionBy(g).orderBy("id")
    brute = df.withColumn("total", F.sum("v").over(w).cast("bigint"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, brute.collect()), key=repr)
    numbered = row_number_by_key(df, [g], "id", "rn", bucket_width=16)
    per_group = {}
    for r in numbered.collect():
        per_group.setdefault(fold(r.g), []).append((r.id, r.rn))
    for members in per_group.values():
        assert sorted(rn for _, rn in members) == list(range(1, len(members) + 1))
        ordered = sorted(members)
        assert all(a[0] <= b[0] for a, b in zip(ordered, ordered[1:]))


def one_edit_apart(a, b):
    """Whether one character replaced, added or left out, or two neighbours swapped, turn a into b."""
    if len(a) == len(b):
        places = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(places) == 2 and places[1] == places[0] + 1 and a[places[0]] == b[places[1]] and a[places[1]] == b[places[0]]
        return len(places) == 1 or swapped
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_clusters_match_brute_force(spark):
    # Made-up company names: case, accent, padding and typos; some two edits apart, short or without letters.
    names = ["Harrowgate Logistics", "harrowgate logistics", "Hárrowgate Logistics ", "Harowgate Logistics",
             "Harrowgate Logistic", "Bolt", "bolt", "Bold", "Stogri Systems", "Stogri Sistems", "Stogir Systems",
             "Nimmar Bank", "Nimar Bonk", "Korsel Media", "abcdefgh", "bcdefghi", "abcde", "abcdef", "!!!", "???", "!!!"]
    names += ["q" * i + "z" * (130 - i) for i in range(130)]  # a chain of single edits
    df = spark.createDataFrame([(n,) for n in names], "company string")
    got = {r.company: r.cluster for r in spelling_clusters(df, "company").collect()}
    names = sorted(set(names))
    form = {n: "".join(ch for ch in fold(n.strip()) if ch.isalnum()) or f"={n}" for n in names}
    cluster = {n: n for n in names}
    for a, b in itertools.combinations(names, 2):
        x, y = form[a], form[b]
        long = min(len(x), len(y)) >= 6 and "=" not in (x[0], y[0])
        if x == y or long and one_edit_apart(x, y):
            low, high = sorted((cluster[a], cluster[b]))
            cluster = {n: low if c == high else c for n, c in cluster.items()}
    assert got == cluster


def test_dictionaries_too_large_to_broadcast_give_the_same_copies(spark, small, monkeypatch):
    from reference import normalized

    from rollcall.operators import spelling
    from rollcall.plans import cleaning

    broadcast = cleaning.cleaned(spark, small).collect()
    monkeypatch.setattr(spelling, "BROADCAST_MAX_BYTES", 0)
    shuffled = cleaning.cleaned(spark, small).collect()
    assert normalized(shuffled) == normalized(broadcast)


def test_lower_case_never_leaves_a_group_of_equal_text(spark):
    from rollcall.functions.text import ci

    points = spark.range(1, 0x1FFFF).where("id < 55296 OR id > 57343")
    text = points.selectExpr("decode(unhex(lpad(hex(id), 8, '0')), 'UTF-32') AS c")
    assert text.where(ci(F.lower("c")) != ci("c")).count() == 0


def test_copies_are_grouped_without_collating_rows(spark):
    df = spark.createDataFrame([("Acme", "x", 1), ("ácme", "X", 1), ("Bolt", None, 2)], SCHEMA)
    once = deduplicate(df)
    assert "collat" not in once._jdf.queryExecution().optimizedPlan().toString().lower()
    assert sorted(map(tuple, once.collect()), key=repr) == [("Acme", "x", 1), ("Bolt", None, 2)]


def test_many_copies_of_one_row_are_numbered_in_pieces(spark, monkeypatch):
    from rollcall.operators import duplicates

    monkeypatch.setattr(duplicates, "PIECE", 4)
    df = spark.createDataFrame([("acme", "x", 1)] * 11 + [("Acme", "x", 1)] * 2, SCHEMA)
    got = number_copies(df, min_row_num=2).collect()
    assert sorted((r.row_num, r.a) for r in got) == [(2, "Acme")] + [(n, "acme") for n in range(3, 14)]


def test_copies_are_found_in_small_scan_tasks(spark, small, monkeypatch):
    from rollcall.plans import cleaning

    seen, name = {}, "spark.sql.files.maxPartitionBytes"
    write = cleaning.snapshot
    monkeypatch.setattr(cleaning, "snapshot", lambda df, to: seen.update({to: spark.conf.get(name)}) or write(df, to))
    cleaning.cleaned(spark, small)
    for query in (cleaning.occurrence_numbers, cleaning.find_duplicates, cleaning.find_duplicates_five):
        query(spark, small)
    assert len(seen) == 4 and set(seen.values()) == {"8m"}


def test_only_rows_with_copies_move(spark):
    rows = [(f"company {i}", "x", i) for i in range(200)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows + [("Company 7", "X", 7)], 4), SCHEMA)
    place = F.spark_partition_id().alias("place")
    before, after = ({tuple(r[:3]): r.place for r in d.select("*", place).collect()} for d in (df, deduplicate(df)))
    assert len(after) == 200 and ("Company 7", "X", 7) in after
    assert sum(after[row] != before[row] for row in after) < 10


@pytest.mark.parametrize("bits", [64, 1 << 28])
def test_few_marks_for_copies_give_the_same_rows(spark, monkeypatch, bits):
    from rollcall.operators import duplicates

    monkeypatch.setattr(duplicates, "MARK_BITS", bits)
    rows = [(f"company {i % 150}" if i % 3 else None, "X" if i % 2 else "x", i % 4 or None) for i in range(900)]
    first = {}
    for row in sorted(rows, key=lambda r: [(v is not None, v) for v in r]):
        first.setdefault((row[0], row[1].lower(), row[2]), row)
    got = deduplicate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(first.values(), key=repr)


def test_plain_text_starts_as_the_collation_says(spark):
    from rollcall.functions.text import ci, ci_startswith

    # Made-up texts: accents, wide letters and control characters around the prefix.
    texts = ["Crypto", "CRYPTO currency", " crypto", "crypt", "", None, "cr\u00fdpto", "crypto\u0301x", "\x01crypto", "cry\x01pto",
             "\uff23rypto", "crypto\n", "cry pto", "cry-pto", "Crypto\u00df"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", ci_startswith("t", "crypto").alias("a"), ci("t").startswith(F.lit("crypto")).alias("b")).collect()
    assert [(r.t, r.a) for r in got] == [(r.t, r.b) for r in got]


def test_backfill_joins_rows_on_keys_as_spelled(spark):
    df = spark.createDataFrame([("Acme", "x", 1), ("ácme", None, 2), ("ACME", None, 3), ("Bolt", None, 4), (None, None, 5)], SCHEMA)
    filled = backfill(df, "b", ["a"])
    joins = [line for line in filled._jdf.queryExecution().optimizedPlan().toString().lower().splitlines() if "join" in line]
    assert joins and not any("collat" in line for line in joins)
    assert {r.v: r.b for r in filled.collect()} == {1: "x", 2: "x", 3: "x", 4: None, 5: None}
