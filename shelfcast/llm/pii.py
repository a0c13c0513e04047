"""Detect personal data (PII) with weak supervision, using only built-in Spark functions.

1. Detectors propose candidate spans, and regex, gazetteer and context labelers vote on each.
2. Spark counts vote patterns across the corpus. From these counts, expectation-maximisation
   estimates each labeler's accuracy, and the resulting soft labels train a span classifier.
3. The classifier scores all candidates as a column expression. Validated e-mail addresses, IP
   addresses, card numbers and phone numbers are base spans, which are kept regardless of score.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.corpus import DOC_KEY, with_doc_key, select_doc_text
from shelfcast.llm.label_model import estimate_labeler_accuracies, train_classifier
from shelfcast.llm.pii_labelers import DETECTORS, LABELERS
from shelfcast.session import materialize_as_parquet

CONTEXT_CHARACTERS = 40

# Classifier features besides the votes: an intercept, and patterns in the value or its left context.
_FEATURE_PATTERNS = [
    ("value", ""),
    ("value", r"^.{12}"),
    ("value", r"[ .-]"),
    ("before", r"[:=]\s*+[\"']?\z"),
    ("before", r"(?:^|[.!?\n])\s*+\z"),
]


@dataclass(frozen=True)
class SpanModel:
    """Labeler accuracies and classifier coefficients for each detector in `DETECTORS`."""

    accuracies: list[dict[str, float]]
    coefficients: list[list[float]]


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return `doc_id` and `spans`, an array of (`kind`, `start`, `end`, `is_base`) sorted by start.

    Offsets are zero-based code points with an exclusive end. Base spans of different kinds may
    overlap, and ties follow `BASE_KINDS` order. A span added by the classifier is never contained
    in a base span. If `model` is omitted, one is trained on `docs`.

    Null and empty texts have no spans, and long texts are not truncated. Each row is evaluated on
    its own text, even with missing ids or duplicate rows. Other columns are ignored, and empty
    input produces empty output.
    """
    return _with_spans(select_doc_text(docs), model).select("row.doc_id", "spans")


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder for its kind, e.g. [EMAIL].

    Overlapping spans are merged and use the kind of the first span.
    """
    text = F.col("row.text")

    def make_state(output: Column, cursor: Column) -> Column:
        return F.struct(output.alias("written"), cursor.cast("long").alias("read"))

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(text, acc.read + 1, span.start - acc.read)
        with_placeholder = F.concat(
            acc.written, gap_text, F.lit("["), F.upper(span.kind), F.lit("]")
        )
        output = F.when(span.start >= acc.read, with_placeholder).otherwise(acc.written)
        return make_state(output, F.greatest(acc.read, span.end))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc.written, F.substr(text, acc.read + 1))

    redacted_text = F.aggregate(
        "spans", make_state(F.lit(""), F.lit(0)), redact_span, append_remainder
    )
    redacted_row = F.col("row").withField("text", redacted_text)
    return _with_spans(docs, model).select(redacted_row.alias("row")).select("row.*")


def train_span_model(docs: DataFrame) -> SpanModel:
    """Train a span model on `docs` for reuse on other documents."""
    return _fit_span_model(_find_candidate_spans(with_doc_key(docs)))


def _with_spans(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    keyed_docs = with_doc_key(docs)
    candidates = _find_candidate_spans(keyed_docs)
    if model is None:
        candidates = materialize_as_parquet(candidates)
        model = _fit_span_model(candidates)

    coefficients = F.get(F.lit(model.coefficients), "detector")
    terms = F.zip_with(
        coefficients, "inputs", lambda coefficient, value: coefficient * value
    )
    log_odds = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    is_base = F.col("is_base")
    base_kind, added_kind = (
        F.get(F.lit([getattr(detector, field) for detector in DETECTORS]), "detector")
        for field in ("base_kind", "added_kind")
    )
    max_base_end = F.max(F.when(is_base, F.col("end")).otherwise(0)).over(
        Window.partitionBy(*DOC_KEY).orderBy("start")
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "detector", "end", "kind", is_base))
    )
    spans = F.transform(
        sorted_spans,
        lambda s: F.struct(
            *[s[x].alias(x) for x in ("kind", "start", "end", "is_base")]
        ),
    )
    spans_by_doc = (
        candidates.filter(is_base | (added_kind.isNotNull() & (log_odds > 0)))
        .withColumn("kind", F.when(is_base, base_kind).otherwise(added_kind))
        .withColumn("reach", max_base_end)
        .filter(is_base | (F.col("end") > F.col("reach")))
        .groupBy(*DOC_KEY)
        .agg(spans.alias("spans"))
    )
    return keyed_docs.join(spans_by_doc, DOC_KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _find_candidate_spans(keyed_docs: DataFrame) -> DataFrame:
    """Return each `detector` match with `start`, `end`, `is_base` and `inputs` (votes and features).

    Spark returns regex matches and the gaps between them but not their offsets, so offsets are
    computed as a running sum of their lengths.
    """
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    votes = F.coalesce(
        *[
            F.when(F.col("detector") == idx, detector.votes(value, before, after))
            for idx, detector in enumerate(DETECTORS)
        ]
    )
    features = F.array(
        *[F.col(name).rlike(pattern).cast("int") for name, pattern in _FEATURE_PATTERNS]
    )
    base_detectors = [
        idx for idx, detector in enumerate(DETECTORS) if detector.base_kind
    ]
    passes_check = F.get("inputs", LABELERS.index("check")) > 0
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy(*DOC_KEY, "detector").orderBy("number")
    )
    return (
        _find_detector_matches(keyed_docs)
        .withColumns({"length": F.length(value), "inputs": F.concat(votes, features)})
        .select(*DOC_KEY, "detector", "number", "gap", "length", "inputs")
        .distinct()
        .withColumns(
            {
                "end": end,
                "is_base": F.col("detector").isin(base_detectors) & passes_check,
            }
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .drop("number", "gap", "length")
    )


def _find_detector_matches(keyed_docs: DataFrame) -> DataFrame:
    """Return each `detector` match with its index (`number`), context and preceding `gap` length."""
    text = F.col("text")
    prefilter_cols = {d.clue: f"clue_{idx}" for idx, d in enumerate(DETECTORS)}
    value_cols, gap_cols = {}, {}
    for idx, detector in enumerate(DETECTORS):
        matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
        value_cols[f"values_{idx}"] = F.when(
            F.col(prefilter_cols[detector.clue]), matches
        ).otherwise(F.array())
        gap_cols[f"gaps_{idx}"] = F.when(
            F.size(f"values_{idx}") > 0, F.split(text, detector.pattern)
        )

    def build_match_structs(detector_idx: int) -> Column:
        gaps = F.col(f"gaps_{detector_idx}")
        return F.transform(
            f"values_{detector_idx}",
            lambda value, match_idx: F.struct(
                F.lit(detector_idx).alias("detector"),
                match_idx.alias("number"),
                F.length(gaps[match_idx]).alias("gap"),
                value.alias("value"),
                F.right(gaps[match_idx], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[match_idx + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    return (
        keyed_docs.select(*DOC_KEY, "row.text")
        .withColumns(
            {name: text.rlike(pattern) for pattern, name in prefilter_cols.items()}
        )
        .withColumns(value_cols)
        .withColumns(gap_cols)
        .select(
            *DOC_KEY,
            F.inline(F.concat(*map(build_match_structs, range(len(DETECTORS))))),
        )
    )


def _fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit the model on the counts of each distinct pattern of votes and features.

    A detector has at most 3 ** 5 * 2 ** 4 patterns, regardless of corpus size.
    """
    pattern_counts = sorted(
        candidates.groupBy("detector", "is_base", "inputs").count().collect()
    )
    model = SpanModel([], [])
    for detector_idx in range(len(DETECTORS)):
        detector_rows = [row for row in pattern_counts if row.detector == detector_idx]
        inputs = np.reshape(
            [row.inputs for row in detector_rows],
            (-1, len(LABELERS + _FEATURE_PATTERNS)),
        )
        counts = np.array([row["count"] for row in detector_rows])
        is_base = np.array([row.is_base for row in detector_rows], bool)
        accuracies, soft_labels = estimate_labeler_accuracies(
            inputs[:, : len(LABELERS)], counts, is_base
        )
        model.accuracies.append(dict(zip(LABELERS, accuracies.tolist())))
        model.coefficients.append(
            train_classifier(inputs, counts, soft_labels, accuracies).tolist()
        )
    return model
