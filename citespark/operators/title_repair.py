"""Journal titles that still need a curated name: missing, garbled or spelled two ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citespark.functions.columns import is_blank
from citespark.functions.ranking import global_rank
from citespark.session import materialize

ACCENTED_LETTERS = range(0xC0, 0x180)
MISREAD_AS = ("cp1252", "mac_roman")


def misread_letters() -> dict[str, str]:
    """Each accented letter by the two characters that its UTF-8 bytes show in a one-byte encoding."""
    found = {}
    for letter in map(chr, ACCENTED_LETTERS):
        for encoding in MISREAD_AS:
            shown = letter.encode().decode(encoding, "ignore")
            if len(shown) == 2:  # some bytes stand for nothing in Windows-1252
                found[shown] = letter
    return found


def _misread_pattern() -> str:
    seconds: dict[str, str] = {}
    for first, second in misread_letters():
        seconds[first] = seconds.get(first, "") + second
    return "|".join(f"{first}[{second}]" for first, second in seconds.items())


def is_garbled(title: str) -> Column:
    return F.coalesce(F.regexp_like(title, F.lit(_misread_pattern())), F.lit(False))


def restore_letters(title: str) -> Column:
    """The title with every misread letter restored in one pass, so that a restored letter starts no new pair."""
    letters = F.create_map(*[F.lit(x) for pair in misread_letters().items() for x in pair])
    pieces = F.regexp_extract_all(title, F.lit(f"(?s){_misread_pattern()}|."), F.lit(0))
    return F.array_join(F.transform(pieces, lambda p: F.coalesce(F.try_element_at(letters, p), p)), "")


def title_repair_worklist(titled: DataFrame, metadata: DataFrame) -> DataFrame:
    """Journals with a faulty title after the curated ones are applied, busiest first, with a proposal.

    ``missing`` titles get the name of the journal's catalogue record (smallest
    source id), ``garbled`` ones their letters back, and a ``variant`` that differs
    from another journal's title only in case or spacing the spelling used most.
    """
    uses = F.col("works_total") + F.col("citations_total")
    spelling = F.lower(F.regexp_replace("source_name", r"\s+", " "))
    rows = materialize(
        titled.select("issn_l", "source_name", "works_total", "citations_total", uses.alias("_uses"), spelling.alias("_key")),
        "titled_journals",
    )
    spellings = rows.where(~is_blank("source_name")).groupBy("_key", "source_name").agg(F.sum("_uses").alias("_n"))
    usual = spellings.groupBy("_key").agg(F.min_by("source_name", F.struct(-F.col("_n"), F.col("source_name"))).alias("_usual"))
    recorded = metadata.groupBy("issn_l").agg(F.min_by("source_name", "source_id").alias("_recorded"))
    problem = (
        F.when(is_blank("source_name"), "missing")
        .when(is_garbled("source_name"), "garbled")
        .when(F.col("_usual") != F.col("source_name"), "variant")
    )
    suggestion = (
        F.when(F.col("problem") == "missing", F.col("_recorded"))
        .when(F.col("problem") == "garbled", restore_letters("source_name"))
        .otherwise(F.col("_usual"))
    )
    faulty = (
        rows.join(usual, "_key", "left")
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .join(recorded, "issn_l", "left")
        .withColumn("suggested_title", suggestion)
    )
    ranked = global_rank(faulty, [F.col("_uses").desc(), F.col("issn_l").asc()])
    return ranked.select("rank", "issn_l", "source_name", "problem", "suggested_title", "works_total", "citations_total")
