"""Fingerprints that tell which paragraphs two versions of a text don't share.

A text is the set of its paragraphs' 64-bit digests. Its fingerprint is an invertible Bloom lookup table:
each digest is added to one cell in each of three rows, and a cell holds the number of its digests, their
exclusive or, and that of their checksums. Subtracting one version's cells from the other's cancels what
they share. Peeling then takes out, again and again, the digests that are alone in a cell, until all that
differ are known. If cells remain, too much differs for the table, and it is done again with more cells.

All of this is SQL functions. More cells come as small tables for groups of digests, so that the work grows
with the text, not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A paragraph ends with a line, with a sentence if it has 80 characters by then, or after 300.
PARAGRAPH = r"[^\n]{80,300}?[.!?]+\n*|[^\n]{1,300}\n*|\n+"
#: Cells in a row of a fingerprint, and in those of the larger tables that follow when a group's fails. Powers of two.
ROW_CELLS, LARGER = 8, (32, 128, 1024)
#: Rounds of peeling after which a table counts as too small.
ROUNDS = 8
#: Digests of both versions that a group has, about, and the number of times that groups are halved at most.
GROUP_DIGESTS, HALVINGS = 8, 24


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def paragraph_digests(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda paragraph: F.xxhash64(paragraph)))


def _cell(n: Column, key: Column, check: Column) -> Column:
    return F.struct(n.alias("n"), key.alias("key"), check.alias("check"))


def _belongs(key: Column, row: int, size: int, place: Column) -> Column:
    """Whether a digest is added to this cell of a row."""
    return F.shiftright(key, 13 * row + 7).bitwiseAND(F.lit(size - 1)) == place


def cells(digests: Column, size: int = ROW_CELLS) -> Column:
    """The lookup table of some digests: three rows of ``size`` cells."""
    empty = _cell(F.lit(0), F.lit(0).cast("long"), F.lit(0))
    add = lambda cell, d: _cell(cell["n"] + 1, cell["key"].bitwiseXOR(d), cell["check"].bitwiseXOR(F.hash(d)))
    filled = lambda row: lambda place: F.aggregate(F.filter(digests, lambda d: _belongs(d, row, size, place)), empty, add)
    return F.array(*(F.transform(F.sequence(F.lit(0), F.lit(size - 1)), filled(row)) for row in range(3)))


def subtract(ours: Column, theirs: Column) -> Column:
    """The cells of what only one of two tables of equal size has; n is negative for theirs."""
    less = lambda a, b: _cell(a["n"] - b["n"], a["key"].bitwiseXOR(b["key"]), a["check"].bitwiseXOR(b["check"]))
    return F.zip_with(ours, theirs, lambda a, b: F.zip_with(a, b, less))


def peel(table: Column, size: int = ROW_CELLS) -> Column:
    """Digests in a difference of tables, as key and n (1 for ours, -1 for theirs); NULL if it has too many for its size."""
    alone = lambda rows: F.array_distinct(
        F.transform(F.filter(F.flatten(rows), lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.hash(c["key"]))), lambda c: F.struct(c["key"].alias("key"), c["n"].alias("n")))
    )
    take = lambda cell, d: _cell(cell["n"] - d["n"], cell["key"].bitwiseXOR(d["key"]), cell["check"].bitwiseXOR(F.hash(d["key"])))
    rest = lambda out, row: lambda cell, place: F.aggregate(F.filter(out, lambda d: _belongs(d["key"], row, size, place)), cell, take)
    without = lambda rows, out: F.array(*(F.transform(F.get(rows, F.lit(row)), rest(out, row)) for row in range(3)))
    step = lambda state, _: _let(
        alone(state["rows"]),
        lambda out: F.when(F.size(out) == 0, state).otherwise(F.struct(without(state["rows"], out).alias("rows"), F.concat(state["found"], out).alias("found"))),
    )
    start = F.struct(table.alias("rows"), F.array().cast("array<struct<key: bigint, n: int>>").alias("found"))
    left = lambda rows: F.exists(F.flatten(rows), lambda c: (c["n"] != 0) | (c["key"] != 0) | (c["check"] != 0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda state: F.when(~left(state["rows"]), state["found"]))


def fingerprint(table: Column) -> Column:
    """A table as text: its cells, joined by commas, each as n:key:check."""
    return F.array_join(F.transform(F.flatten(table), lambda c: F.concat_ws(":", c["n"], c["key"], c["check"])), ",")


def read_fingerprint(text: Column, size: int = ROW_CELLS) -> Column:
    """The table that a fingerprint states."""
    cell = lambda parts: _cell(F.get(parts, F.lit(0)).cast("int"), F.get(parts, F.lit(1)).cast("long"), F.get(parts, F.lit(2)).cast("int"))
    flat = F.transform(F.split(text, ","), lambda c: cell(F.split(c, ":")))
    return F.array(*(F.slice(flat, row * size + 1, size) for row in range(3)))


def differing(ours: Column, theirs: Column) -> Column:
    """Digests that only one of two fingerprints has, as key and n (1 for ours, -1 for theirs); NULL if they are too many, about 15."""
    return peel(subtract(read_fingerprint(ours), read_fingerprint(theirs)))


def _grouped(digests: Column, halvings: Column) -> Column:
    """Digests in groups by their highest bits. Each halving goes over all of them once."""
    bit = lambda d, level: F.call_function("shiftright", d, F.lit(63) - level).bitwiseAND(F.lit(1))
    halves = lambda level: lambda group: F.array(F.filter(group, lambda d: bit(d, level) == 0), F.filter(group, lambda d: bit(d, level) == 1))
    levels = F.slice(F.sequence(F.lit(0), F.lit(HALVINGS - 1)), F.lit(1), halvings)
    return F.aggregate(levels, F.array(digests), lambda groups, level: F.flatten(F.transform(groups, halves(level))))


def _number_apart(ours: Column, theirs: Column) -> Column:
    """Number of digests that only one side of a group has, from the first table that is large enough."""
    sizes = (ROW_CELLS, *LARGER)
    peeled = (F.array_size(peel(subtract(cells(ours, size), cells(theirs, size)), size)) for size in sizes)
    # Digests that agree in all bits that place them never come apart, in no table.
    return F.coalesce(*peeled, F.size(F.array_except(ours, theirs)) + F.size(F.array_except(theirs, ours)))


def likeness(ours: str, theirs: str) -> Column:
    """Share of all digests that two texts share, from their tables in the columns <name>_cells, or larger ones of <name>_digests.

    Two texts without a paragraph are alike.
    """
    a, b = F.col(f"{ours}_digests"), F.col(f"{theirs}_digests")
    both = F.size(a) + F.size(b)
    halvings = F.least(F.greatest(F.round(F.log2(both / GROUP_DIGESTS)), F.lit(0)), F.lit(HALVINGS)).cast("int")
    in_groups = F.aggregate(F.zip_with(_grouped(a, halvings), _grouped(b, halvings), _number_apart), F.lit(0), lambda n, apart: n + apart)
    apart = F.coalesce(F.array_size(peel(subtract(F.col(f"{ours}_cells"), F.col(f"{theirs}_cells")))), in_groups)
    return F.when(both == 0, 1.0).otherwise(_let(apart, lambda n: (both - n) / (both + n)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and next_text, the text of the document with the next higher doc_id; the first follows the last.

    Rows are dealt out by ranges of doc_id. The first row of each range also goes to the range before.
    """
    spark = docs.sparkSession
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    number = F.coalesce("doc_id", F.lit(-(1 << 63)))
    least, points = docs.select(number.alias("doc_id")).agg(F.min("doc_id"), F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()
    firsts = sorted({least, *(points or ())} - {None}) or [0]
    steps = [1 << k for k in reversed(range(len(firsts).bit_length()))]
    first = F.array(*map(F.lit, firsts))
    search = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(F.get(first, at + step) <= number, at + step).otherwise(at))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), number.alias("number"), search.alias("range"))
    own = F.struct("range", F.lit(False).alias("extra"))
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(len(firsts))).alias("range"), F.lit(True).alias("extra"))
    rows = rows.select("doc_id", "text", "number", F.explode(F.when(F.get(first, F.col("range")) == F.col("number"), F.array(own, before)).otherwise(F.array(own))).alias("to"))
    order = Window.partitionBy("to.range").orderBy("to.extra", "number", F.xxhash64("text"))
    return rows.withColumn("next_text", F.lead("text").over(order)).where("NOT to.extra").select("doc_id", "text", "next_text")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version, and their likeness.

    In the edited text, the last quarter (rounded down) of the characters is replaced by as many from the
    start of the next document's text, or all of it. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness to the edited and to the next text.

    A NULL text counts as empty, and has no paragraphs. A NULL doc_id comes first. Rows that
    repeat a doc_id are documents of their own, ordered by a hash of their text. A single document
    follows itself. Other columns are ignored.
    """
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("next_text", F.lit(1), quarter))
    texts = ("text", "edited", "next_text")
    rows = with_next_text(docs).withColumn("edited", edited)
    rows = rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        *(paragraph_digests(F.col(c)).alias(f"{c}_digests") for c in texts),
    )
    rows = rows.withColumns({f"{c}_cells": cells(F.col(f"{c}_digests")) for c in texts})
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("text_cells")).alias("fingerprint"),
        fingerprint(F.col("edited_cells")).alias("edited_fingerprint"),
        likeness("text", "edited").alias("near_edited"),
        likeness("text", "next_text").alias("near_next"),
    )
