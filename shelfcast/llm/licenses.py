"""Recognising licences sentence by sentence (German, Manabe and Inoue, 2010).

Legal sentences are normalised and mapped to the identifiers of known sentences. Ordered rules then
match runs of identifiers. All of it is built-in functions on one row at a time, with no shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import select_doc_text
from shelfcast.llm.license_rules import CATEGORIES, LEGAL_STEMS, RULES, SENTENCES

UNKNOWN = "unknown"

# A full stop, unless it shortens "version", or a line without words. Other line breaks only wrap.
_SENTENCE_END = r"(?<!\bv)(?<!\bver)[.?](?=\s)|\n[^\p{L}\p{N}\n]*+\n"

# What may head a grant without restricting it.
_HEADING = r"(?:<copyright><rights_reserved>)?"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Name the licences that each document states.

    Returns `doc_id`, `licenses` (sorted SPDX identifiers), `category` (the strictest of
    `CATEGORIES` among them, "unknown" if licence sentences match no rule, else "none") and
    `sentence_ids` (in the order of the text, "unknown" for one about licences that isn't known).
    Case, punctuation, comment marks and line wrapping don't matter. A sentence that joins several
    licences by "or" or "and" states them all.

    Null and empty texts have no licence, and texts of any length are read whole. Each row is judged
    by its own text, whether ids are missing or rows repeated. Other columns are ignored; no rows
    give no rows.
    """
    lowered = F.col("lowered")
    sentence_ids = F.col("sentence_ids")
    legal = F.filter(
        F.split(lowered, _SENTENCE_END), lambda s: _contains_any(s, LEGAL_STEMS)
    )
    normalised = F.transform(
        legal, lambda s: F.trim(F.regexp_replace(s, r"[^\p{L}\p{N}]+", " "))
    )
    identified = F.flatten(F.transform(normalised, _match_sentence_ids))
    has_sentences = F.size(sentence_ids) > 0
    strictest = F.get(F.lit(list(CATEGORIES)), F.array_max("matched.strictness"))
    return (
        select_doc_text(docs)
        .select("doc_id", F.lower("text").alias("lowered"))
        .withColumn(
            "sentence_ids",
            F.when(_contains_any(lowered, LEGAL_STEMS), identified).otherwise(
                F.array()
            ),
        )
        .withColumn("matched", F.when(has_sentences, _match_rules(sentence_ids)))
        .select(
            "doc_id",
            F.array_sort(
                F.array_distinct(F.coalesce("matched.license", F.array()))
            ).alias("licenses"),
            F.coalesce(strictest, F.when(has_sentences, UNKNOWN), F.lit("none")).alias(
                "category"
            ),
            sentence_ids,
        )
    )


def _contains_any(text: Column, stems: list[str]) -> Column:
    return reduce(or_, [text.contains(stem) for stem in stems])


def _match_sentence_ids(sentence: Column) -> Column:
    """The known sentences within a normalised one, which may run several together."""
    places = F.array(
        *[
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b"), 0).alias(
                    "place"
                ),
                F.lit(priority).alias("priority"),
                F.lit(identifier).alias("identifier"),
            )
            for priority, (identifier, pattern) in enumerate(SENTENCES.items())
        ]
    )

    def add_if_elsewhere(taken: Column, hit: Column) -> Column:
        is_taken = F.array_contains(taken["place"], hit.place)
        return F.when(is_taken, taken).otherwise(F.array_append(taken, hit))

    def or_unknown(taken: Column) -> Column:
        is_unknown = (F.size(taken) == 0) & sentence.rlike(r"\blicen[cs]")
        return F.when(is_unknown, F.array(F.lit(UNKNOWN))).otherwise(
            taken["identifier"]
        )

    hits = F.sort_array(F.filter(places, lambda hit: hit.place > 0))
    nothing = F.array().cast(
        "array<struct<place: int, priority: int, identifier: string>>"
    )
    return F.aggregate(hits, nothing, add_if_elsewhere, or_unknown)


def _match_rules(sentence_ids: Column) -> Column:
    """The `license` and `strictness` of the rules that match, each using up its sentences."""
    rules = F.array(
        *[
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(CATEGORIES.index(rule.category)).alias("strictness"),
                F.lit(f"{_HEADING}<{rule.sentences.replace(' ', '><')}>").alias(
                    "pattern"
                ),
            )
            for rule in RULES
        ]
    )

    def state(unused: Column, matched: Column) -> Column:
        return F.struct(unused.alias("unused"), matched.alias("matched"))

    def try_rule(so_far: Column, rule: Column) -> Column:
        unused = F.regexp_replace(so_far.unused, rule.pattern, F.lit("|"))
        applied = state(unused, F.array_append(so_far.matched, rule))
        return F.when(F.regexp_like(so_far.unused, rule.pattern), applied).otherwise(
            so_far
        )

    spelt = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    nothing = F.array().cast(
        "array<struct<license: string, strictness: int, pattern: string>>"
    )
    return F.aggregate(
        rules, state(spelt, nothing), try_rule, lambda final: final.matched
    )
