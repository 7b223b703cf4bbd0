"""Case-insensitive substring matching of free text against a term dictionary.

Affiliation text is free text, and a department or school counts as named
when its name occurs anywhere inside it.  Matching runs over *distinct*
lower-cased strings only, and the results are joined back to the rows that
carry them.

Every term is looked up by the few characters of it that the fewest other terms
hold, so names that all begin "department of" have different keys.  Strings emit
all their character runs of that length, an equi-join proposes pairs, and
``instr`` confirms them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 4  # characters of a key; a shorter term is its own key


def _grams(text: str, size: Column | int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(F.col(text), i, F.lit(size) if isinstance(size, int) else size))


def match_terms(strings: DataFrame, terms: DataFrame) -> DataFrame:
    """Pairs (``ls``, term row) where the lower-cased term occurs in the lower-cased string ``ls``.

    ``strings`` has one column ``ls`` (already lower-cased and distinct);
    ``terms`` has ``term`` (lower-cased, non-empty) plus any payload columns.
    """
    of_term = terms.select("term").distinct().select("term", F.explode(F.array_distinct(_grams("term", Q))).alias("_g"))
    shared = of_term.groupBy("_g").agg(F.count(F.lit(1)).alias("_terms"))
    keys = of_term.join(shared, "_g").groupBy("term").agg(F.min_by("_g", F.struct("_terms", "_g")).alias("_g"))
    runs = F.concat(*[_grams("ls", size) for size in range(1, Q + 1)])
    in_string = strings.select("ls", F.explode(F.array_distinct(runs)).alias("_g"))
    return in_string.join(terms.join(keys, "term"), "_g").where(F.instr(F.col("ls"), F.col("term")) > 0).drop("_g")
