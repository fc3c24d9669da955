"""Audit how far the sources of a language diverge in what they write about.

Each source gives every term of its language a smoothed share of its text. Where a source's shares
differ from another's, or from the whole language's, it covers other ground, or holds junk of its own.

Terms are ranked through cells: all terms with the same count in a source and in its language diverge
alike, so the divergence is worked out once for each pair of counts. The cells are ranked, each standing
for as many ranks as it has terms, and only cells that reach the wanted ranks give out their terms.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from rollcall.llm import terms
from rollcall.sources.snapshots import snapshot

LETTERS = terms.alphabet(string.ascii_lowercase)
#: Shares are whole numbers of this many parts, reached in steps that keep products within 64 bits.
STEP, STEPS = 1000, 3
#: A term counts if so many documents of its language have it.
MIN_DOCUMENTS = 3
TOP_TERMS = 200
#: A task sends its counts once it holds this many.
FLUSH = 300_000
#: Terms times sources that are compared at once.
BLOCK = 1 << 18
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("documents", pa.int64())])
_BY_TERM = "lang string, term string, n_lang long, sources array<string>, counts array<long>"


def _counted(groups: dict, parts: int) -> Iterator[pa.RecordBatch]:
    tables = []
    for (lang, source), (n, documents) in groups.items():
        found = len(n)
        tables.append(pa.table([pa.array([lang] * found, pa.string()), pa.array([source] * found, pa.string()), pa.array(n, pa.binary()), pa.array(n.values(), pa.int64()), pa.array([documents[t] for t in n], pa.int64())], schema=_COUNTS))
    if tables:
        table = pa.concat_tables(tables).combine_chunks()
        yield from terms.deal(table, (terms.hashes(table["term"].combine_chunks()) % np.uint64(parts)).astype(np.int32))


def _kept(table: pa.Table, min_documents: int) -> pa.Table:
    """One row for each term that enough documents of its language have, with its count in each source."""
    rows = terms.gather(table["block"]).group_by(["lang", "term", "source"]).aggregate([("n", "sum"), ("documents", "sum")])
    total = rows.group_by(["lang", "term"]).aggregate([("n_sum", "sum"), ("documents_sum", "sum"), ("source", "list"), ("n_sum", "list")])
    total = total.filter(pc.greater_equal(total["documents_sum_sum"], min_documents))
    return pa.table({"lang": total["lang"], "term": total["term"].cast(pa.string()), "n_lang": total["n_sum_sum"], "sources": total["source_list"], "counts": total["n_sum_list"]})


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(1000**3 * count / total)`` for count <= total: a long division, exact for totals up to 9e15."""
    whole, rest = np.zeros_like(count), count
    for _ in range(STEPS):
        digit = rest * STEP // total
        whole, rest = whole * STEP + digit, rest * STEP - digit * total
    return whole + 1


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(count: Column, total: Column, vocabulary: Column) -> Column:
    """The smoothed share of a term, as a column. Decimals hold what 64 bits don't."""
    return _div(F.lit(STEP**STEPS).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)"), (total + vocabulary).cast("decimal(20,0)")) + 1


def compare_sources(docs: DataFrame, top: int = TOP_TERMS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """How far each source diverges from the others of its language, and by which terms from the language.

    docs has text, lang and source; NULL is ''. Terms are runs of letters and non-ASCII characters, with
    A-Z in lower case; those in at least ``min_documents`` documents of a language count. A group (source
    or language) gives each of its language's V terms the share p = 1 + floor(10**9 (n + 1) / (N + V)),
    N being the sum of its counts n. The divergence of p from q is floor((p - q)**2 / q).

    Returns lang, source, part, item, value and rank (from 1, by value downwards, then by item in
    UTF-8 order). Part ``pair`` has every other source of the language, with the divergence summed over
    all terms (0 without any). Part ``term`` has the ``top`` terms that the source uses more than its language.

    Documents without terms, and languages without any that count, still have their pairs. Repeated rows
    count every time. Other columns are ignored. An empty table gives an empty result. The list of groups is
    gathered; it is far shorter than the result, which has a row for each two of them.
    """
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    docs = docs.select(name("lang"), name("source"), "text")
    parts = 3 * terms.part_count(docs)  # rows with their terms written out take more memory than numbers

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = defaultdict(lambda: (Counter(), Counter()))
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), terms.utf8(batch["text"]), strict=True):
                n, documents = groups[lang, source]
                held -= len(n)
                seen = set()
                for words in terms.split(text, LETTERS):
                    n.update(words)
                    seen.update(words)
                documents.update(seen)
                held += len(n)
                if held >= FLUSH:
                    yield from _counted(groups, parts)
                    groups.clear()
                    held = 0
        yield from _counted(groups, parts)

    counted = docs.mapInArrow(count, terms.PACKED)
    kept = snapshot(counted.groupBy("part").applyInArrow(lambda t: _kept(t, min_documents), _BY_TERM), "terms")
    by_source = kept.select("lang", "term", "n_lang", F.explode(F.arrays_zip("sources", "counts")).alias("s")).select("lang", "term", "n_lang", F.col("s.sources").alias("source"), F.col("s.counts").alias("n"))
    vocabularies = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n_lang").alias("all_lang"))
    groups = docs.select("lang", "source").distinct().join(by_source.groupBy("lang", "source").agg(F.sum("n").alias("all_source")), ["lang", "source"], "left").join(vocabularies, "lang", "left").na.fill(0)
    groups = snapshot(groups, "groups")
    return _pairs(kept, groups).unionByName(_terms(by_source, groups, top))


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Part ``pair``: the sources of a language compared with each other over all terms."""
    totals = defaultdict(dict)
    for row in groups.orderBy("lang", "source").collect():
        totals[row["lang"]][row["source"]] = row["all_source"] + row["v"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            table = pa.table(batch)
            for lang in pc.unique(table["lang"]).to_pylist():
                own = table.filter(pc.equal(table["lang"], lang))
                names, total = pa.array(totals[lang], pa.string()), np.array([*totals[lang].values()])
                found = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                for begin in range(0, len(own), max(1, BLOCK // len(names))):
                    part = own.slice(begin, max(1, BLOCK // len(names)))
                    counts = np.zeros((len(part), len(names)), np.int64)
                    row = pc.list_parent_indices(part["sources"].combine_chunks())
                    counts[row, pc.index_in(pc.list_flatten(part["sources"]), names).to_numpy()] = pc.list_flatten(part["counts"]).to_numpy()
                    p = share(counts + 1, total)
                    for i in range(len(names)):
                        apart = p[:, i : i + 1] - p
                        found[i] += (apart * apart // p).sum(axis=0)
        for lang, found in sums.items():
            names = [*totals[lang]]
            for i, source in enumerate(names):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(names), "source": [source] * len(names), "item": names, "value": found[i]})

    compared = kept.select("lang", "sources", "counts").mapInArrow(compare, "lang string, source string, item string, value long")
    # Sources of languages without terms that count have no sums, but are pairs too.
    every = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").withColumn("value", F.lit(0).cast("long"))
    summed = compared.unionByName(every).where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def _terms(by_source: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """Part ``term``: rank cells of equal counts, then give out the terms of those that reach the top."""
    group, cell = ["lang", "source"], ["lang", "source", "n", "n_lang"]
    p, q = _share(F.col("n"), F.col("all_source"), F.col("v")), _share(F.col("n_lang"), F.col("all_lang"), F.col("v"))
    cells = by_source.groupBy(*cell).agg(F.count("*").alias("terms")).join(groups, group).withColumn("p", p).withColumn("q", q).where("p > q")
    cells = cells.select(*cell, "terms", _div((F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")).alias("value"))
    # Every value stands for one term at least, so more than ``top`` values are never needed.
    values = cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
    best = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = values.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)
    above = F.coalesce(F.sum("terms").over(best.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("above", above).where(F.col("above") < top).select(*group, "value")
    chosen = by_source.join(cells.join(values, [*group, "value"]).drop("terms"), cell)
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "term"))
    return chosen.withColumn("rank", rank).where(F.col("rank") <= top).select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
