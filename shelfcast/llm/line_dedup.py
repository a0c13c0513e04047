"""Removing runs of lines that the corpus already holds, with built-in functions only.

Every window of consecutive lines is hashed, and an aggregation finds the first occurrence of each.
Only these first occurrences go back to their documents: any other window must be a later one. So a
window that is everywhere is merged before the shuffle and never joined.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import (
    DOC_KEY,
    SPANS_TYPE,
    with_doc_key,
    index_array,
    select_doc_text,
)


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove each line in `window` consecutive lines that also occur earlier.

    Earlier is in a document with a smaller id, or further up in the same one. Lines end at line
    feeds and are compared unchanged. Windows overlap and are judged on the input; one of nothing
    but blank lines is layout and no repeat. Returns `doc_id`, `n_lines`, `n_removed`,
    `removed_spans` (merged runs of lines from 0, end excluded) and `kept_text`.

    A null text has no lines and stays null; an empty one has one line. Texts of any length are read
    whole. Rows that share an id are ordered by a hash of their text, repeated rows are one document
    and get the same result, and rows without an id come after all others. Other columns are
    ignored; no rows give no rows.
    """
    return _with_dedup_outcome(select_doc_text(docs), window).select(
        "row.doc_id", "outcome.*"
    )


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """The documents with the texts of `remove_repeated_lines`, less those that lose every line."""
    stays = _evaluate_once(
        F.col("outcome"), lambda own: (own.n_removed < own.n_lines) | (own.n_lines == 0)
    )
    changed = F.col("row").withField("text", F.col("outcome.kept_text"))
    return (
        _with_dedup_outcome(docs, window)
        .filter(stays)
        .select(changed.alias("row"))
        .select("row.*")
    )


def _with_dedup_outcome(docs: DataFrame, window: int) -> DataFrame:
    """Each `row` with its `outcome`."""
    rows = with_doc_key(docs)
    lines = F.coalesce(F.split("row.text", "\n"), F.array())
    in_window = _window_lines(F.col("lines"), F.col("start"), window)
    firsts = (
        rows.select(*DOC_KEY, lines.alias("lines"))
        .withColumn("start", F.explode(index_array(F.size("lines") - window + 1)))
        # Two hashes, as a corpus of a trillion windows would have collisions in one.
        .groupBy(*[F.xxhash64(F.lit(seed), *in_window) for seed in (1, 2)])
        .agg(F.min(F.struct(*DOC_KEY, "start")).alias("first"))
        .select("first.*")
        .groupBy(*DOC_KEY)
        .agg(F.collect_list("start").alias("firsts"))
    )
    outcome = _evaluate_once(
        lines,
        lambda own: _build_dedup_outcome(own, F.coalesce("firsts", F.array()), window),
    )
    return rows.join(firsts, DOC_KEY, "left").select("row", outcome.alias("outcome"))


def _build_dedup_outcome(lines: Column, firsts: Column, window: int) -> Column:
    """What becomes of a document's lines, given the starts of its first occurrences."""
    not_first = F.array_except(index_array(F.size(lines) - window + 1), firsts)
    later = F.filter(
        not_first, lambda at: F.concat(*_window_lines(lines, at, window)).rlike(r"\S")
    )

    def without(spans: Column) -> Column:
        removed = F.flatten(
            F.transform(spans, lambda span: F.sequence(span.start, span.end - 1))
        )
        kept = F.transform(
            F.array_except(index_array(F.size(lines)), removed), lambda at: lines[at]
        )
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.size(removed).cast("long").alias("n_removed"),
            spans.cast(SPANS_TYPE).alias("removed_spans"),
            F.when(F.size(lines) > 0, F.array_join(kept, "\n")).alias("kept_text"),
        )

    return _evaluate_once(
        _evaluate_once(later, lambda starts: _merged(starts, window)), without
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once.

    As a column of its own, the optimizer could move it into a lambda and so into every element.
    """
    return F.transform(F.array(value), use)[0]


def _window_lines(lines: Column, start: Column, window: int) -> list[Column]:
    return [F.get(lines, start + step) for step in range(window)]


def _merged(starts: Column, window: int) -> Column:
    """The maximal spans that windows cover, given their starts in ascending order."""

    def apart(start: Column, next_start: Column) -> Column:
        return F.coalesce(next_start - start > window, F.lit(True))

    opening = F.filter(starts, lambda start, ix: apart(F.get(starts, ix - 1), start))
    closing = F.filter(starts, lambda start, ix: apart(start, F.get(starts, ix + 1)))
    return F.zip_with(
        opening,
        closing,
        lambda a, b: F.struct(a.alias("start"), (b + window).alias("end")),
    )
