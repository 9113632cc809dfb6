"""PII detection using weak supervision, with no labelled training data.

The labelers in :mod:`tallyhouse.llm.pii_labelers` vote on every candidate span in the corpus. Spark counts each
pattern of votes and features; the resulting table is bounded in size and is the only input to training. For each
entity type, expectation-maximisation (Dawid and Skene, 1979) estimates the labelers' reliability from their
agreement. The posteriors serve as soft labels for a logistic span classifier, which makes the final predictions.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.logistic import fit_ridge, logit, sigmoid
from tallyhouse.llm.pii_labelers import (
    ENTITY_TYPES,
    LABELERS,
    FEATURE_FUNCTIONS,
    Span,
    find_base_spans,
    find_candidates,
    compute_feature_bits,
)
from tallyhouse.llm.workers import map_chunks

_VOTES_PERSONAL = np.array([labeler.votes_personal for labeler in LABELERS])
_FEATURE_BITS = len(LABELERS) + len(FEATURE_FUNCTIONS)
_PRIOR_SPANS = 10
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class _BoundedRate:
    """A rate smoothed towards a prior and clipped to bounds that prevent label switching between the two classes."""

    prior: float
    least: float
    most: float

    def estimate(self, successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return np.clip(
            (successes + _PRIOR_SPANS * self.prior) / (trials + _PRIOR_SPANS),
            self.least,
            self.most,
        )


_PII_RATE = _BoundedRate(0.3, 1e-6, 0.9)
_RECALL = _BoundedRate(0.6, 0.25, 0.99)
_FALSE_POSITIVE_RATE = _BoundedRate(0.02, 1e-6, 0.05)


@dataclass(frozen=True)
class Reliabilities:
    """Each labeler's recall and false positive rate, relative to the class it votes for."""

    personal_share: float
    recall: np.ndarray
    false_alarms: np.ndarray

    @classmethod
    def estimate(cls, votes: np.ndarray, counts: np.ndarray) -> "Reliabilities":
        """Run expectation-maximisation over distinct vote patterns, weighted by their span counts."""
        ones = np.ones(len(LABELERS))
        model = cls(
            _PII_RATE.prior, _RECALL.prior * ones, _FALSE_POSITIVE_RATE.prior * ones
        )
        for _ in range(_MAX_ITERATIONS):
            probs = model.chances(votes)
            pii = (counts * probs)[:, None]
            non_pii = (counts * (1 - probs))[:, None]
            target = np.where(_VOTES_PERSONAL, pii, non_pii)
            non_target = np.where(_VOTES_PERSONAL, non_pii, pii)
            model = cls(
                float(_PII_RATE.estimate(pii.sum(), counts.sum())),
                _RECALL.estimate((target * votes).sum(axis=0), target.sum(axis=0)),
                _FALSE_POSITIVE_RATE.estimate(
                    (non_target * votes).sum(axis=0), non_target.sum(axis=0)
                ),
            )
            if np.allclose(model.chances(votes), probs, atol=1e-7):
                break
        return model

    def chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior PII probability for each row of votes, or zero if no labeler votes for PII."""
        ratios = np.where(
            votes,
            self.recall / self.false_alarms,
            (1 - self.recall) / (1 - self.false_alarms),
        )
        log_odds = logit(self.personal_share) + np.log(ratios) @ np.where(
            _VOTES_PERSONAL, 1, -1
        )
        return sigmoid(log_odds) * votes[:, _VOTES_PERSONAL].any(axis=1)


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted classifier for one entity type. ``weights`` has one entry per feature bit, then the intercept."""

    reliabilities: Reliabilities
    weights: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "SpanClassifier":
        features = _build_feature_matrix(patterns)
        votes = features[:, : len(LABELERS)] > 0
        reliabilities = Reliabilities.estimate(votes, counts)
        # Fall back to a simple majority vote for features not seen in the corpus.
        prior = np.concatenate(
            [np.where(_VOTES_PERSONAL, 2, -2), np.zeros(len(FEATURE_FUNCTIONS)), [-1]]
        )
        # Log-scale the counts so that frequent patterns do not dominate rare ones.
        return cls(
            reliabilities,
            fit_ridge(
                features, reliabilities.chances(votes), np.log1p(counts), 0.01, prior
            ),
        )

    def chances(self, patterns: np.ndarray) -> np.ndarray:
        return sigmoid(_build_feature_matrix(patterns) @ self.weights)


def fit_span_classifiers(docs: DataFrame) -> dict[str, SpanClassifier]:
    """Fit one classifier per entity type from the votes on all documents, defaulting to majority vote without data.

    Values are deduplicated per feature pattern, since duplicates and boilerplate add no information about the labelers.
    """

    def to_record(text: str, span: Span, pattern: int) -> tuple[str, int, int]:
        return (
            span.kind,
            pattern,
            xxh64_intdigest(text[span.start : span.end].encode()) >> 1,
        )

    def extract_records(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        return [
            list({to_record(text, *candidate) for candidate in candidates})
            for text, candidates in _iter_text_candidates(texts)
        ]

    records = map_chunks(
        text_or_empty(),
        extract_records,
        "array<struct<kind: string, pattern: int, value_hash: long>>",
    )
    pattern_counts = (
        docs.select(F.inline(records))
        .distinct()
        .groupBy("kind", "pattern")
        .count()
        .toArrow()
        .sort_by("pattern")
    )

    def fit(kind: str) -> SpanClassifier:
        kind_counts = pattern_counts.filter(pc.field("kind") == kind)
        return SpanClassifier.fit(
            kind_counts["pattern"].to_numpy(), kind_counts["count"].to_numpy()
        )

    return {kind.name: fit(kind.name) for kind in ENTITY_TYPES}


def detect_pii(
    docs: DataFrame, classifiers: Mapping[str, SpanClassifier], threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII span, sorted by start.

    Offsets are zero-based code points, with an exclusive end. All base spans are kept, even if they overlap; ties on
    start follow the order of ``BASE_KINDS``. Candidates that meet the threshold are added in descending order of
    probability, unless they overlap a span that is already selected.

    Null and empty texts have no spans. Rows are processed independently without a shuffle, so null ids, duplicate
    rows and empty DataFrames pass through.
    """
    find_spans = _make_span_finder(classifiers, threshold)
    return docs.withColumn(
        "spans",
        map_chunks(
            text_or_empty(),
            find_spans,
            "array<struct<kind: string, start: int, end: int>>",
        ),
    )


def redact_pii(
    docs: DataFrame, classifiers: Mapping[str, SpanClassifier], threshold: float = 0.5
) -> DataFrame:
    """Replace each span that :func:`detect_pii` finds in ``text`` with its entity type, as in ``Write to [EMAIL].``

    Overlapping spans are merged into one placeholder, named after the first. Null texts become empty strings. All
    rows and all other columns are preserved, and no shuffle is needed.
    """
    find_spans = _make_span_finder(classifiers, threshold)
    redacted = map_chunks(
        text_or_empty(),
        lambda texts: list(map(_redact_spans, texts.to_pylist(), find_spans(texts))),
        "string",
    )
    return docs.withColumn("text", redacted)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def _make_span_finder(
    classifiers: Mapping[str, SpanClassifier], threshold: float
) -> Callable[[pa.Array], list[list[Span]]]:
    probs = {
        kind: classifier.chances(np.arange(1 << _FEATURE_BITS))
        for kind, classifier in classifiers.items()
    }

    def select_spans(text: str, candidates: list[tuple[Span, int]]) -> list[Span]:
        spans = find_base_spans(text)
        covered = np.zeros(len(text), bool)
        for _, start, end in spans:
            covered[start:end] = True
        for prob, span in sorted(
            ((probs[span.kind][pattern], span) for span, pattern in candidates),
            reverse=True,
        ):
            if prob >= threshold and not covered[span.start : span.end].any():
                covered[span.start : span.end] = True
                spans.append(span)
        return sorted(spans, key=lambda span: span.start)

    def find_spans(texts: pa.Array) -> list[list[Span]]:
        return [
            select_spans(text, candidates)
            for text, candidates in _iter_text_candidates(texts)
        ]

    return find_spans


def _iter_text_candidates(
    texts: pa.Array,
) -> Iterator[tuple[str, list[tuple[Span, int]]]]:
    """Yield each text with its candidate spans and feature bits. A much faster RE2 pass prefilters entity types."""
    match_flags = zip(
        *(
            pc.match_substring_regex(texts, kind.proposal).to_pylist()
            for kind in ENTITY_TYPES
        )
    )
    for text, flags in zip(texts.to_pylist(), match_flags):
        candidates = (
            candidate
            for kind, flag in zip(ENTITY_TYPES, flags)
            if flag
            for candidate in find_candidates(text, kind)
        )
        yield text, [
            (candidate.span, compute_feature_bits(candidate))
            for candidate in candidates
        ]


def _build_feature_matrix(patterns: np.ndarray) -> np.ndarray:
    bits = patterns[:, None] >> np.arange(_FEATURE_BITS) & 1
    return np.column_stack([bits, np.ones(len(patterns))])
