"""Clusters of near-identical spellings.

Two spellings are linked when their normalised forms (case and accents folded, only letters and digits
kept) are equal, or, for forms of at least ``min_typo_length`` characters, one edit apart: a character
replaced, added or left out, or two neighbours swapped.  Clusters are the connected components of these
links.  A name without letters or digits is its own form, so it equals only itself.

No pairs are built.  Forms meet under keys that only forms one edit apart share, and each is linked to
the smallest form of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.fold import folded
from rollcall.operators.components import connected_components
from rollcall.session import cut_lineage


def normalized_form(c: Column) -> Column:
    letters = F.regexp_replace(folded(F.trim(c)), r"[^\p{L}\p{N}]", "")
    return F.when(letters == "", F.concat(F.lit("="), c)).otherwise(letters)


def _each_place(form: Column, last: Column, edited) -> Column:
    """``edited(before, at)`` for each place up to ``last``, with the text before it."""
    return F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: edited(F.substring(form, F.lit(1), i - 1), i))


def replaced_keys(form: Column) -> Column:
    """The form with each character masked; forms that share one differ in that character alone."""
    rest = lambda i: F.substring(form, i + 1, F.length(form))
    return _each_place(form, F.length(form), lambda before, i: F.concat(before, F.lit("*"), rest(i)))


def swapped_keys(form: Column) -> Column:
    """The form with each pair of neighbours marked and sorted; forms that share one have them swapped."""
    one = lambda i: F.substring(form, i, F.lit(1))
    pair = lambda i: F.concat(F.least(one(i), one(i + 1)), F.greatest(one(i), one(i + 1)))
    rest = lambda i: F.substring(form, i + 2, F.length(form))
    return _each_place(form, F.length(form) - 1, lambda before, i: F.concat(before, F.lit("<"), pair(i), F.lit(">"), rest(i)))


def shortened_forms(form: Column) -> Column:
    """The form without each of its characters."""
    return _each_place(form, F.length(form), lambda before, i: F.concat(before, F.substring(form, i + 1, F.length(form))))


def spelling_clusters(names: DataFrame, column: str, min_typo_length: int = 6) -> DataFrame:
    """``(column, cluster)`` for every distinct non-NULL value of ``column``;
    ``cluster`` is the binary-smallest spelling in its component."""
    spellings = names.select(F.col(column).alias("name")).where(F.col("name").isNotNull()).distinct()
    spellings = cut_lineage(spellings.select("name", normalized_form(F.col("name")).alias("form")))
    forms = spellings.select("form").distinct()
    long_forms = forms.where((F.length("form") >= min_typo_length) & ~F.col("form").startswith("="))
    form = F.col("form")
    keyed = long_forms.select("form", F.explode(F.array_union(replaced_keys(form), swapped_keys(form))).alias("key"))
    smallest = keyed.groupBy("key").agg(F.min("form").alias("a"), F.count("*").alias("forms")).where("forms > 1")
    edits = keyed.join(smallest, "key").select("a", F.col("form").alias("b")).where("a != b")
    # A character left out counts only if the shorter text is a name of its own.
    shorter = long_forms.select(F.explode(shortened_forms(form)).alias("a"), F.col("form").alias("b"))
    edits = edits.unionAll(shorter.join(long_forms.withColumnRenamed("form", "a"), "a", "left_semi").select("a", "b"))
    roots = connected_components(edits).withColumnRenamed("node", "form")
    rooted = spellings.join(roots, "form", "left").select("name", F.coalesce("root", "form").alias("root"))
    clusters = rooted.groupBy("root").agg(F.min("name").alias("cluster"))
    return rooted.join(clusters, "root").select(F.col("name").alias(column), "cluster")
