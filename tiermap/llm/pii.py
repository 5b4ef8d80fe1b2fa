"""Detect and redact personally identifiable information (PII) using weak supervision.

Three labelers vote on every candidate span in the corpus (see `pii_candidates`). For each PII kind,
expectation-maximisation estimates labeler accuracies from those votes. The resulting posteriors serve as soft labels
for a logistic regression span classifier, which uses additional features and makes the final prediction. Base spans,
which are validated by a strict pattern, are always reported regardless of the classifier's score.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.llm.frames import text_or_empty, expand_struct
from tiermap.llm.label_model import NO, YES, LabelModel, fit_label_model, logistic
from tiermap.llm.pii_candidates import (
    KINDS,
    LABELERS,
    Candidate,
    candidates,
    extract_span_features,
)
from tiermap.llm.workers import apply_in_workers
from tiermap.operators.ranking import top_per_key
from tiermap.sources.scratch import materialize_scratch_table

_NUM_FEATURES = 1 << 18

# PII kinds with a checksum or range check that real data fails only when mistyped, and the assumed typo rate.
# When only this check and the gazetteer vote and they disagree, the votes alone cannot identify which is wrong.
_CHECKED_KINDS = ("ip", "card", "phone", "iban")
_TYPO_RATE = 0.01

_EXAMPLE_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("votes", pa.list_(pa.int32())),
        ("features", pa.list_(pa.int32())),
    ]
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
            "score": pa.float64(),
        }
    )
)

Span = tuple[str, int, int, bool, float]


def _hash_features(text: str, candidate: Candidate) -> list[int]:
    return [
        crc32(feature.encode()) % _NUM_FEATURES
        for feature in extract_span_features(text, candidate)
    ]


def _has_positive_vote(votes: Sequence[int]) -> bool:
    """Return whether any labeler voted YES. Candidates without a positive vote are assumed not to be PII."""
    return YES in votes


def _fit_labelers(kind: str, vote_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
    known_miss_rates = (
        {LABELERS.index("regex"): _TYPO_RATE} if kind in _CHECKED_KINDS else None
    )
    return fit_label_model(
        vote_counts,
        len(LABELERS),
        NO,
        _has_positive_vote,
        known_misses=known_miss_rates,
    )


def _fit_classifier(
    features: np.ndarray, labels: np.ndarray, steps: int = 200, l2_penalty: float = 0.5
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on soft labels with full-batch AdaGrad and return its weights."""
    feature_ids, columns = np.unique(features, return_inverse=True)
    weights = np.zeros(len(feature_ids))
    squared_grad_sum = np.full(len(feature_ids), 1e-9)
    for _ in range(steps):
        errors = logistic(weights[columns].sum(axis=1)) - labels
        gradient = (
            np.bincount(columns.ravel(), errors.repeat(features.shape[1]))
            + l2_penalty * weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return np.bincount(feature_ids, weights, _NUM_FEATURES)


@dataclass(frozen=True)
class PiiModel:
    """Fitted PII detector, consisting of a label model per PII kind and the span classifier's weights."""

    label_models: Mapping[str, LabelModel]
    weights: np.ndarray

    def spans(self, text: str, threshold: float) -> list[Span]:
        """Return all base spans plus non-overlapping candidates above `threshold`, selected greedily by score."""
        scored = [
            (
                float(logistic(self.weights[_hash_features(text, candidate)].sum())),
                candidate,
            )
            for candidate in candidates(text)
        ]
        selected, is_covered = [], bytearray(len(text))
        for score, (kind, start, end, is_base, _) in sorted(
            scored, key=lambda pair: (not pair[1].is_base, -pair[0])
        ):
            if is_base or (
                kind in self.label_models
                and score > threshold
                and not any(is_covered[start:end])
            ):
                selected.append((kind, start, end, is_base, round(score, 6)))
                is_covered[start:end] = b"\1" * (end - start)
        return sorted(selected, key=lambda span: (KINDS.index(span[0]), span[1]))


def fit_pii_model(
    docs: DataFrame, examples_per_pattern: int = 200, text_col: str = "text"
) -> PiiModel:
    """Fit a PII model on deduplicated candidates from the full text of unlabeled documents.

    Labeler accuracies are estimated from all distinct candidates. The classifier is trained on a hash-based sample of
    up to `examples_per_pattern` candidates for each combination of kind and three votes (at most 243 combinations).
    It rejects kinds not seen during training, so a model fitted on an empty corpus detects only base spans.
    """

    def extract_examples(texts: pa.Array) -> list[list[tuple]]:
        return [
            [
                (candidate.kind, candidate.votes, _hash_features(text, candidate))
                for candidate in candidates(text)
            ]
            for text in texts.to_pylist()
        ]

    examples_col = apply_in_workers(
        docs.sparkSession,
        extract_examples,
        text_or_empty(text_col),
        pa.list_(_EXAMPLE_TYPE),
    ).alias("examples")
    examples_df = materialize_scratch_table(
        docs.select(examples_col).select(F.inline("examples")).distinct(),
        "pii-candidates",
    )

    counts_by_kind = defaultdict(dict)
    for kind, votes, count in examples_df.groupBy("kind", "votes").count().collect():
        counts_by_kind[kind][tuple(votes)] = count
    label_models = {
        kind: _fit_labelers(kind, vote_counts)
        for kind, vote_counts in counts_by_kind.items()
    }
    if not label_models:
        return PiiModel({}, np.zeros(_NUM_FEATURES))

    sample_df = top_per_key(
        examples_df,
        ["kind", "votes"],
        [F.xxhash64("features")],
        examples_per_pattern,
        "rank",
    )
    sample = sorted(sample_df.collect())
    labels = [
        (
            label_models[row.kind].probability(row.votes)
            if _has_positive_vote(row.votes)
            else 0.0
        )
        for row in sample
    ]
    return PiiModel(
        label_models,
        _fit_classifier(np.array([row.features for row in sample]), np.array(labels)),
    )


def find_pii(
    docs: DataFrame, model: PiiModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add a `pii` column with the spans detected in each full text, sorted by kind (in `KINDS` order), then by start.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, a `base` flag and the classifier's
    `score`. Only base spans of different kinds may overlap. Null or empty text yields no spans. This does not
    trigger a shuffle.
    """

    def detect_batch(texts: pa.Array) -> list[list[Span]]:
        return [model.spans(text, threshold) for text in texts.to_pylist()]

    return docs.withColumn(
        "pii",
        apply_in_workers(
            docs.sparkSession, detect_batch, text_or_empty(text_col), _SPANS_TYPE
        ),
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= position:
            parts += text[position:start], f"[{kind.upper()}]"
        position = max(position, end)
    return "".join([*parts, text[position:]])


def redact_pii(
    docs: DataFrame, model: PiiModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add the `pii` column described in `find_pii` and a `redacted` text column.

    Each group of overlapping spans is replaced with a single placeholder such as [EMAIL].
    """

    def redact_batch(texts: pa.Array) -> list[tuple]:
        detections = (
            (text, model.spans(text, threshold)) for text in texts.to_pylist()
        )
        return [(spans, _redact_spans(text, spans)) for text, spans in detections]

    result_type = pa.struct({"pii": _SPANS_TYPE, "redacted": pa.string()})
    return expand_struct(
        docs,
        apply_in_workers(
            docs.sparkSession, redact_batch, text_or_empty(text_col), result_type
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of kind:start:end entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
