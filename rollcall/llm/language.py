"""Language identification with error-correcting output codes.

Each language has a codeword. For each bit, a classifier on byte n-grams tells the languages with a 1
from those with a 0. A text gets the language whose codeword loses least against the classifiers'
margins, each weighted by how well its classifier separates; a close second marks it as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType, StructField, StructType

from rollcall.llm import arrays
from rollcall.llm.rows import whole_row

GRAM_BITS = 13
#: Labelled texts of each language that a model is fitted on, about; more are thinned out evenly by a hash.
SAMPLE_ROWS = 20_000
#: A best codeword whose share of the likelihood is below this is ambiguous.
MIN_SCORE = 0.6
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (+1 or -1, by language and bit), gram weights by bit, and weights of the bits."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(n: int) -> np.ndarray:
    """Codewords of +1 and -1: every way to part up to five languages in two, else random ones with about ten bits a doubling."""
    if n < 2:
        return np.ones((n, 0))
    if n <= 5:
        bits = [[1] + [1 if column >> k & 1 else -1 for k in range(n - 1)] for column in range(2 ** (n - 1) - 1)]
        return np.array(bits, np.float64).reshape(-1, n).T
    random = np.random.default_rng(n)
    codes = random.choice([-1.0, 1.0], (n, 10 * int(np.ceil(np.log2(n)))))
    return codes[:, np.abs(codes.sum(axis=0)) < n]


def _grams(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hashed three-byte grams of a run of texts, and where those of each text begin. Zeros follow a text's end."""
    padded = np.concatenate((texts.data, np.zeros(2, np.uint8))).astype(np.uint32)
    second, third = padded[1:-1].copy(), padded[2:].copy()
    ends = texts.offsets[1:][np.diff(texts.offsets) > 0]
    second[ends - 1] = third[ends - 1] = third[np.maximum(ends - 2, 0)] = 0
    grams = padded[:-2] | second << np.uint32(8) | third << np.uint32(16)
    return ((grams * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)).astype(np.int64), texts.offsets


def _lower(batch: pa.RecordBatch) -> pa.Array:
    return pc.utf8_lower(batch["text"])


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on the text and lang of documents; rows where either is NULL are left out.

    The gram counts are summed by Spark. What reaches the driver is one row for each language and
    gram, whose number does not depend on the corpus. Each language is thinned to ``sample_rows`` texts
    on its own, so a rare one is learned from all it has.
    """
    labelled = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    order = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    # The text with the least hash always stays, so that no language is thinned to nothing.
    limit = F.greatest(F.lit(sample_rows) / F.count("*") * (1 << 30), F.min(order) + 1)
    limits = labelled.groupBy(F.col("lang").alias("of")).agg(limit.alias("limit"))
    labelled = labelled.join(F.broadcast(limits), F.col("lang") == F.col("of")).where(order < F.col("limit")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for texts in arrays.text_runs(_lower(batch)):
                grams, offsets = _grams(texts)
                for i in range(len(texts)):
                    total = sums.setdefault(langs[texts.first + i], np.zeros(1 << GRAM_BITS, np.int64))
                    total += np.bincount(grams[offsets[i] : offsets[i + 1]], minlength=1 << GRAM_BITS)
        for lang, total in sums.items():
            has = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(has), pa.string()), pa.array(has), pa.array(total[has])], ["lang", "gram", "n"])

    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(set(counts["lang"])))
    table = np.zeros((len(languages), 1 << GRAM_BITS))
    table[[languages.index(x) for x in counts["lang"]], counts["gram"].astype(int)] = counts["n"]
    chance = (table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True) if languages else table
    codes = codewords(len(languages))
    ones, zeros = ((codes == side).T.astype(float) @ chance / np.maximum((codes == side).sum(axis=0), 1)[:, None] for side in (1, -1))
    weights = np.log(np.maximum(ones, 1e-12)) - np.log(np.maximum(zeros, 1e-12))
    apart = ((ones - zeros) * weights).sum(axis=1)  # how far a gram tells the two sides apart, on average
    return LanguageModel(languages, codes, weights.T.astype(np.float32), apart / max(apart.sum(), 1e-12))


def _margins(model: LanguageModel, grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each classifier's margin for each text. Grams are weighed some at a time, which bounds the memory that a long text takes."""
    sums = np.zeros((len(offsets) - 1, model.weights.shape[1]))
    for at in range(0, len(grams), arrays.RUN_BYTES):
        some = grams[at : at + arrays.RUN_BYTES]
        edges = np.clip(offsets - at, 0, len(some))
        has = np.flatnonzero(np.diff(edges))
        sums[has] += np.add.reduceat(model.weights[some], edges[has], axis=0)
    return sums / np.maximum(np.sqrt(np.diff(offsets)), 1)[:, None]


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codeword nearest to each row of margins, and its share of the likelihood of all."""
    loss = np.stack([np.logaddexp(0, -margins * code) @ model.trust for code in model.codes], axis=1)
    likely = np.exp((loss.min(axis=1, keepdims=True) - loss) * 8)
    return loss.argmin(axis=1), 1 / likely.sum(axis=1)


def identify(docs: DataFrame, model: LanguageModel, *keep: Column | str) -> DataFrame:
    """Predict each text's language: doc_id, the columns ``keep``, lang_pred, score (0 to 1), ambiguous.

    Only the text counts. A NULL text, or one without a letter, is ``und`` with score 0, as is every
    text if the model knows no language. All rows are returned, repeated ones too.
    """
    rows = docs.select("doc_id", *keep, "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    kept = rows.columns[:-2]
    one = len(model.languages) == 1

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for texts in arrays.text_runs(_lower(batch)) if model.languages else ():
                grams, offsets = _grams(texts)
                found = (np.zeros(len(texts), np.int64), np.ones(len(texts))) if one else decode(model, _margins(model, grams, offsets))
                best.append(found[0])
                score.append(found[1])
            known = batch["has_letter"].to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best, score = np.concatenate(best), np.concatenate(score)
            if not model.languages:
                best, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            names = np.where(known, np.array(model.languages or (UNKNOWN,), object)[best], UNKNOWN)
            columns = [pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(known & (score < MIN_SCORE))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns], [*kept, "lang_pred", "score", "ambiguous"])

    added = {"lang_pred": "string", "score": "double", "ambiguous": "boolean"}
    return rows.mapInArrow(predict, StructType([*(rows.schema[c] for c in kept), *(StructField(c, DataType.fromDDL(t)) for c, t in added.items())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that no model learns from: a quarter, by the checksum of their number."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def identify_by_split(docs: DataFrame) -> DataFrame:
    """Learn from the documents that aren't held out, then predict all: doc_id, held_out, lang_pred, score, ambiguous."""
    return identify(docs, fit(docs.where(~held_out())), held_out().alias("held_out"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents whose language can be told, unchanged. Texts that are NULL or have no letter go, as do ambiguous ones."""
    told = identify(docs, fit(docs.where(~held_out())), whole_row(docs))
    return told.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")).select("row.*")
