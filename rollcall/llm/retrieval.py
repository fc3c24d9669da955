"""Ranked lexical search: the best documents for each query by term weights, without reading all postings.

The corpus is indexed once for the terms of the queries. Each task then has an index of its own documents,
with every term's postings sorted by impact. For a query, it reads these lists from the top in turn
(No Random Access): what has been read of a document is its lower bound, and what the unread lists could
still add gives the upper bound. Reading goes on until nothing else can reach the best k, ties included,
and their scores are final. What earlier documents of the task have reached is the bar for later ones.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rollcall.llm import terms
from rollcall.sources.snapshots import snapshot

WORDS = terms.alphabet(string.ascii_lowercase + string.digits)
TOP = 20
#: Queries are handled in sets of about this many characters, as every task holds one.
QUERY_CHARS = 1 << 22
#: Postings that a task sorts at once.
BLOCK_POSTINGS = 1 << 21
#: Postings of each list in the first round of reading; each round reads twice as many as the one before.
FIRST_READ = 64


class Postings:
    """Impacts of some documents by term: those of term t are ``[edges[t]:edges[t + 1]]``, highest first."""

    def __init__(self, doc_ids: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        order = np.lexsort((-impact, term))
        self.doc_ids, self.document, self.impact = doc_ids, document[order], impact[order]
        self.edges = np.searchsorted(term[order], np.arange(n_terms + 1))

    def best(self, query: dict[int, int], k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the best k by (score downwards, doc_id) among scores of at least ``bar``.

        ``query`` has the number of times that each term occurs in it.
        """
        lists = [(int(self.edges[t]), int(self.edges[t + 1]), n) for t, n in query.items() if self.edges[t] < self.edges[t + 1]]
        lower = np.zeros(len(self.doc_ids), np.int64)
        unread = np.ones((len(lists), len(self.doc_ids)), bool)
        at, size = [begin for begin, _, _ in lists], FIRST_READ
        while True:
            frontier = np.zeros(len(lists), np.int64)
            for i, (_, end, n) in enumerate(lists):
                stop = min(at[i] + size, end)
                read = self.document[at[i] : stop]
                lower[read] += n * self.impact[at[i] : stop]
                unread[i, read] = False
                at[i] = stop
                frontier[i] = n * self.impact[stop] if stop < end else 0
            size *= 2
            if len(lower) > k:
                bar = max(bar, int(np.partition(lower, -k)[-k]))
            rest = int(frontier.sum())
            if rest >= bar:
                continue  # a document that no list has shown yet could still get in
            near = np.flatnonzero((lower + rest >= bar) & (lower > 0))
            upper = lower[near] + frontier @ unread[:, near]
            near, upper = near[upper >= bar], upper[upper >= bar]
            if (upper == lower[near]).all():
                order = np.lexsort((self.doc_ids[near], -lower[near]))[:k]
                return self.doc_ids[near[order]], lower[near[order]]


def search(docs: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The k documents that score highest for each query: item_id, rank, doc_id, score.

    docs has doc_id and text, queries has item_id and text. Terms are runs of ASCII letters and digits
    and non-ASCII characters, with A-Z in lower case. With N documents that have terms, L terms in all, n in a
    document, df documents that hold a term and tf its occurrences in one, a score is the sum over the query's
    terms, repeats included, of ``w * (10**9 tf div (1000 tf + 12 m))``, where
    ``w = floor(1000 ln((2 N + 2) / (2 df + 1)))`` and ``m = 75 + 25 n N div L``.

    Only scores above 0 count; equal ones rank by doc_id, NULL first. A NULL or empty text has no terms, so it is
    never found and finds nothing. Repeated rows are documents, or queries, of their own; a query's rows come
    together under its item_id. Other columns are ignored. Queries may be many: they are taken in sets of a
    bounded size, each against all documents.
    """
    sets = (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS + 1
    key = F.pmod(F.xxhash64("item_id", "text"), F.lit(sets))
    found = None
    for i in range(sets):
        some = [(row["item_id"], Counter(w for words in terms.split((row["text"] or "").encode(), WORDS) for w in words)) for row in queries.where(key == i).select("item_id", "text").collect()]
        part = _search(docs, some, queries.schema["item_id"].dataType.simpleString(), k)
        found = part if found is None else found.unionByName(part)
    return found


def _index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: its terms in all, and number and occurrences of those that queries have."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, edges, times = [], [], [0], []
            for text in terms.utf8(batch["text"]):
                n, held = 0, Counter()
                for words in terms.split(text, WORDS):
                    n += len(words)
                    held.update(filter(numbers.__contains__, words))
                sizes.append(n)
                found += map(numbers.__getitem__, held)
                times += held.values()
                edges.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return snapshot(rows.mapInArrow(index, "doc_id long, n long, terms array<int>, times array<int>"), "postings")


def _search(docs: DataFrame, queries: list[tuple[object, Counter]], id_type: str, k: int) -> DataFrame:
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(words for _, words in queries))))}
    asked = [{numbers[w]: n for w, n in words.items()} for _, words in queries]
    index = _index(docs, numbers)
    n_docs, n_all = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weight = np.zeros(len(numbers), np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the queries' terms only
        weight[term] = floor(1000 * log((2 * n_docs + 2) / (2 * df + 1)))
    long_text = F.call_function("div", F.col("n").cast("decimal(20,0)") * F.lit(25 * n_docs).cast("decimal(18,0)"), F.lit(n_all).cast("decimal(20,0)"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked]
        for table in _blocks(batches):
            times = table["times"].combine_chunks()
            document, tf = times.value_parent_indices().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            term = table["terms"].combine_chunks().flatten().to_numpy()
            impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * table["m"].to_numpy()[document]))
            ids = table["doc_id"].to_numpy()
            postings = Postings(ids, document, term, impact, len(numbers))
            for i, query in enumerate(asked):
                ids, scores = best[i]
                new_ids, new_scores = postings.best(query, k, int(scores[-1]) if len(scores) == k else 1)
                ids, scores = np.concatenate((ids, new_ids)), np.concatenate((scores, new_scores))
                order = np.lexsort((ids, -scores))[:k]
                best[i] = ids[order], scores[order]
        for i, (ids, scores) in enumerate(best):
            yield pa.RecordBatch.from_pydict({"query": np.full(len(ids), i, np.int32), "doc_id": ids, "score": scores})

    # Ids travel as numbers, NULL as the lowest.
    null = -(1 << 63)
    rows = index.where(F.size("terms") > 0).select(F.coalesce("doc_id", F.lit(null)).alias("doc_id"), (long_text + 75).alias("m"), "terms", "times")
    found = rows.mapInArrow(rank, "query int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    found = found.withColumn("rank", place).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], f"query int, item_id {id_type}")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", F.when(F.col("doc_id") != null, F.col("doc_id")).alias("doc_id"), "score")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined until they hold enough postings."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch["terms"].flatten())
        if size >= BLOCK_POSTINGS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
