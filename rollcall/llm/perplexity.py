"""Score texts by an n-gram language model that the corpus itself teaches.

The model is interpolated modified Kneser-Ney over pairs of tokens. How often a word follows another is
counted over all training texts in Spark; the counts are written as sorted arrays of hashes, in parts by ranges
of the hash. Workers map these files into memory and look up many tokens at a time in the order of
their hashes, so they read neighbouring pages and never hold the model themselves.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F

from rollcall.llm import arrays, terms
from rollcall.session import scratch_path
from rollcall.sources.snapshots import snapshot

#: Stands for the end of each text and, as what comes before its first word, for its beginning.
END = np.uint64(0)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Tokens that a task counts before it sends them, and bytes of text that it scores at once.
COUNT_TOKENS, SCORE_BYTES = 2 << 20, 1 << 22
#: Files of the model, one for each part: of words their hash, count, followers seen once, twice and more, and
#: words seen before them; of pairs their hash and count. Large counts of pairs are rounded to 24 bits.
COLUMNS = {"word": np.uint64, "n": np.int64, "once": np.int64, "twice": np.int64, "more": np.int64, "before": np.int64, "pair": np.uint64, "n_pair": np.float32}


@dataclass(frozen=True)
class Model:
    """Where a model's files are, and what holds for all of it."""

    folder: str
    parts: int
    n_tokens: int = 0
    n_words: int = 0
    n_pairs: int = 0
    #: Discounts of pairs and words seen once, twice and more, and the share of words that is spread over all evenly.
    pair_discounts: tuple[float, ...] = (0, 0, 0)
    word_discounts: tuple[float, ...] = (0, 0, 0)
    spread: float = 1

    def edges(self) -> np.ndarray:
        """The lowest hash of each part."""
        return np.array([((p << 64) + self.parts - 1) // self.parts for p in range(self.parts)], np.uint64)

    def part(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges(), keys, "right") - 1

    def find(self, key: str, columns: list[str], keys: np.ndarray, firsts: np.ndarray | None = None) -> list[np.ndarray]:
        """Values of some keys, 0 for those that aren't there; with ``firsts``, the keys' numbers from 1 first."""
        order = np.argsort(keys)
        ranked = keys[order]
        found = [np.zeros(len(keys), COLUMNS[c]) for c in columns]
        number = np.zeros(len(keys), np.int64)
        bounds = np.append(np.searchsorted(ranked, self.edges()), len(keys))
        for part in np.flatnonzero(np.diff(bounds)):
            stored = load(self.folder, key, part)
            if not len(stored):
                continue
            rows = slice(bounds[part], bounds[part + 1])
            at = np.minimum(np.searchsorted(stored, ranked[rows]), len(stored) - 1)
            there = stored[at] == ranked[rows]
            at, to = at[there], order[rows][there]
            for out, column in zip(found, columns, strict=True):
                out[to] = load(self.folder, column, part)[at]
            if firsts is not None:
                number[to] = at + firsts[part] + 1
        return found if firsts is None else [number, *found]


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def save(folder: str, column: str, part: int, values: np.ndarray) -> None:
    """Write a column of a part. A task that runs twice replaces the file by an equal one."""
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    written = f"{path}/{uuid.uuid4().hex}"
    with store.open_output_stream(written) as file:
        file.write(np.ascontiguousarray(values, COLUMNS[column]))
    store.move(written, f"{path}/{column}-{part}")


def load(folder: str, column: str, part: int) -> np.ndarray:
    """Map a column of a part into memory; an empty one if it was never written.

    From a store without local paths the file is copied first. The copy has no name, so it goes with its last reader.
    """
    store, path = _store(folder)
    path = f"{path}/{column}-{part}"
    info = store.get_file_info(path)
    if info.type == fs.FileType.NotFound or not info.size:
        return np.zeros(0, COLUMNS[column])
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, COLUMNS[column], "r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as file:
        while block := file.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, COLUMNS[column], "r")


def _tokens(column: pa.Array, run_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts: number of the first, hashes of their tokens, and where each text begins."""
    for texts in arrays.text_runs(column, run_bytes):
        texts.data = LOWER[texts.data]
        words = arrays.split_words(texts)
        yield texts.first, np.insert(arrays.hash_words(texts, words), words.offsets[1:], END), words.offsets[:-1] + np.arange(len(texts))


def _before(tokens: np.ndarray, begins: np.ndarray, end: np.ndarray | np.generic) -> np.ndarray:
    """What stands before each token."""
    before = np.roll(tokens, 1)
    before[begins] = end
    return before


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of two words, given by their numbers."""
    return arrays.mix(arrays.mix(before.astype(np.uint64)) + word.astype(np.uint64))


def _summed(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with the sums of their values."""
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else order
    return key[first], *(np.add.reduceat(v[order], first) if len(key) else v for v in values)


def _in_runs(batches: Iterator[pa.RecordBatch], send: Callable) -> Iterator[pa.RecordBatch]:
    """Apply ``send`` to the tokens of many texts at a time."""
    held, size = [], 0
    for batch in batches:
        for _, tokens, begins in _tokens(batch["text"], arrays.RUN_BYTES):
            held.append((tokens, begins + size))
            size += len(tokens)
            if size >= COUNT_TOKENS:
                yield from send(*map(np.concatenate, zip(*held, strict=True)))
                held, size = [], 0
    if held:
        yield from send(*map(np.concatenate, zip(*held, strict=True)))


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Discounts of what was seen once, twice and more, from how much was seen once to four times."""
    if n1 and n2 and n3:
        y = n1 / (n1 + 2 * n2)
        found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
        if all(0 < d < i + 1 for i, d in enumerate(found)):
            return found
    return 0.5, 1.0, 1.5  # a corpus too small or too odd to tell


def _less(n: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return n - np.array((0, *discounts))[np.minimum(n, 3).astype(int)]


def learn(docs: DataFrame) -> Model:
    """Count the words of all texts and their pairs, and write the model to the shared folder.

    Tokens are runs of anything but ASCII white space, with A-Z in lower case, and the end of each text. NULL is an
    empty text. Repeated rows count every time; other columns are ignored.
    """
    docs = docs.select("text")
    model = Model(scratch_path(docs.sparkSession, "language-model"), terms.part_count(docs))

    def send_words(tokens: np.ndarray, begins: np.ndarray) -> Iterator[pa.RecordBatch]:
        word, n = _summed(tokens, np.ones(len(tokens), np.int64))
        yield from terms.deal(pa.table({"word": word, "n": n}), model.part(word))

    def save_words(key: tuple, table: pa.Table) -> pa.Table:
        rows, part = terms.gather(table["block"]), key[0].as_py()
        word, n = _summed(rows["word"].to_numpy(), rows["n"].to_numpy())
        save(model.folder, "word", part, word)
        save(model.folder, "n", part, n)
        return pa.table({"part": pa.array([part], pa.int32()), "words": [len(word)], "tokens": [int(n.sum())]})

    words = docs.mapInArrow(lambda batches: _in_runs(batches, send_words), terms.PACKED)
    sizes = {row["part"]: row for row in words.groupBy("part").applyInArrow(save_words, "part int, words long, tokens long").collect()}
    firsts = np.cumsum([0, *(sizes[p]["words"] if p in sizes else 0 for p in range(model.parts))])
    kind = np.uint32 if firsts[-1] < 1 << 32 else np.uint64

    def send_pairs(tokens: np.ndarray, begins: np.ndarray) -> Iterator[pa.RecordBatch]:
        number = model.find("word", [], tokens, firsts)[0].astype(np.uint64)
        before = _before(number, begins, number[-1])  # the last token is an end
        # Numbers are sorted as one value where they fit into it; equal pairs come together either way.
        order = np.argsort(before << np.uint64(32) | number) if kind is np.uint32 else np.lexsort((number, before))
        before, number = before[order], number[order]
        first = np.flatnonzero(np.concatenate(([True], (before[1:] != before[:-1]) | (number[1:] != number[:-1]))))
        n = np.diff(np.append(first, len(order)))
        before, number = before[first], number[first]
        yield from terms.deal(pa.table({"before": before.astype(kind), "word": number.astype(kind), "n": n}), model.part(_pair(before, number)))

    def save_pairs(key: tuple, table: pa.Table) -> pa.Table:
        rows, part = terms.gather(table["block"]), key[0].as_py()
        before, word, n = (rows[c].to_numpy() for c in ("before", "word", "n"))
        pair = _pair(before, word)
        order = np.argsort(pair)
        pair, before, word, n = pair[order], before[order], word[order], n[order]
        first = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1])))
        pair, before, word, n = pair[first], before[first], word[first], np.add.reduceat(n, first)
        save(model.folder, "pair", part, pair)
        save(model.folder, "n_pair", part, n)
        followed = _summed(before, *((test).astype(np.int64) for test in (n == 1, n == 2, n > 2)))
        preceded = _summed(word, np.ones(len(word), np.int64))
        none = [np.zeros(len(followed[0]), np.int64), np.zeros(len(preceded[0]), np.int64)]
        columns = {"number": (followed[0], preceded[0]), "before": (none[0], preceded[1])} | {c: (followed[i + 1], none[1]) for i, c in enumerate(("once", "twice", "more"))}
        seen = pa.table({c: np.concatenate(x) for c, x in columns.items()})
        dealt = pa.Table.from_batches(terms.deal(seen, np.searchsorted(firsts, seen["number"].to_numpy() - 1, "right") - 1))
        times = np.bincount(np.minimum(n, 5), minlength=5)[1:5].tolist()
        return dealt.append_column("times", pa.array([times] + [[0] * 4] * (len(dealt) - 1), pa.list_(pa.int64())))

    pairs = docs.mapInArrow(lambda batches: _in_runs(batches, send_pairs), terms.PACKED)
    seen = snapshot(pairs.groupBy("part").applyInArrow(save_pairs, f"{terms.PACKED}, times array<long>"), "neighbours")

    def save_neighbours(key: tuple, table: pa.Table) -> pa.Table:
        rows, part = terms.gather(table["block"]), key[0].as_py()
        at = rows["number"].to_numpy().astype(np.int64) - firsts[part] - 1
        sums = {c: np.bincount(at, rows[c].to_numpy(), int(firsts[part + 1] - firsts[part])).astype(np.int64) for c in ("once", "twice", "more", "before")}
        for column, values in sums.items():
            save(model.folder, column, part, values)
        return pa.table({"times": [np.bincount(np.minimum(sums["before"], 5), minlength=5)[1:5].tolist()], "pairs": [int(sums["before"].sum())]})

    total = lambda rows, column="times": [sum(x) for x in zip(*(row[column] for row in rows), strict=True)] or [0] * 4
    words = seen.select("part", "block").groupBy("part").applyInArrow(save_neighbours, "times array<long>, pairs long").collect()
    times = F.array(*(F.sum(F.col("times")[i]) for i in range(4)))
    pair_discounts = _discounts(*(x or 0 for x in seen.agg(times.alias("times")).first()["times"]))
    n1, n2, n3, n4 = total(words)
    n_words, n_pairs = int(firsts[-1]), sum(row["pairs"] for row in words)
    word_discounts = _discounts(n1, n2, n3, n4)
    spread = (word_discounts[0] * n1 + word_discounts[1] * n2 + word_discounts[2] * (n_words - n1 - n2)) / n_pairs if n_pairs else 1
    return Model(model.folder, model.parts, sum(row["tokens"] for row in sizes.values()), n_words, n_pairs, pair_discounts, word_discounts, spread)


def _log_probabilities(model: Model, firsts: np.ndarray, tokens: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count of each token in training, and its log10 probability after the token before it."""
    number, n, once, twice, more, before = model.find("word", ["n", "once", "twice", "more", "before"], tokens, firsts)
    own = _less(before, model.word_discounts) / max(model.n_pairs, 1) + model.spread / (model.n_words + 1)
    end = len(tokens) - 1  # the last token is an end, and so what stands before each text
    context = _before(np.arange(len(tokens)), begins, end)
    n_pair = model.find("pair", ["n_pair"], _pair(number[context], number))[0].astype(float)
    n_pair[(number == 0) | (number[context] == 0)] = 0
    d1, d2, d3 = model.pair_discounts
    left = (d1 * once + d2 * twice + d3 * more)[context]
    followed = np.maximum(n[context], 1)
    return n, np.log10(np.where(n[context] > 0, (_less(n_pair, model.pair_discounts) + left * own) / followed, own))


def score(docs: DataFrame, model: Model, *columns: Column | str) -> DataFrame:
    """Log10 probability of each text: ``columns`` and n_tokens, n_known, train_tokens, base_score, score.

    n_tokens counts the words and the end of the text, n_known those that training has seen, train_tokens all
    tokens of training. base_score is what single words with 0.1 added to their counts give, to compare with. The
    perplexity is ``10 ** (-score / n_tokens)``. A NULL or empty text has only its end. Words never seen in training share
    one place in the vocabulary. A model without any training gives 0.
    """
    rows = docs.select(*columns, "text")
    kept = rows.drop("text").columns if len(rows.columns) == len(columns) + 1 else []
    if len(kept) != len(columns):
        raise ValueError("columns need names of their own, other than text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = np.cumsum([0, *(len(load(model.folder, "word", p)) for p in range(model.parts))])
        total = model.n_tokens + 0.1 * (model.n_words + 1)
        for batch in batches:
            for first, tokens, begins in _tokens(batch["text"], SCORE_BYTES):
                n, logs = _log_probabilities(model, firsts, tokens, begins)
                sums = [np.diff(np.append(begins, len(tokens))), np.add.reduceat((n > 0).astype(np.int64), begins), np.full(len(begins), model.n_tokens)]
                sums += [np.add.reduceat(x, begins) for x in (np.log10((n + 0.1) / total), logs)]
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(first, len(begins)) for c in kept), *map(pa.array, sums)], [*kept, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = rows.drop("text").schema.add("n_tokens", "long").add("n_known", "long").add("train_tokens", "long").add("base_score", "double").add("score", "double")
    return rows.mapInArrow(apply, schema)


def score_by_split(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Score all documents by a model of those that aren't held out: doc_id, held_out and what ``score`` returns.

    Held out are documents whose doc_id, as text, has a CRC-32 divisible by ``folds``; a NULL doc_id counts as ''.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == 0
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    return score(docs, learn(docs.where("NOT held_out")), "doc_id", "held_out")
