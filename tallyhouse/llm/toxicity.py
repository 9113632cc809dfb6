"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching.

Texts and terms are normalized the same way, so accents, homoglyphs and leetspeak cannot evade matching. A single
pass finds all terms and allowlisted phrases; terms inside an allowlisted phrase are ignored. The total matched weight
is divided by the text length, and a logistic function converts that density to a score.

The built-in lexicon is small and English-only. :func:`fit_lexicon` reweights it from labels, adds words and stems in
any language found in the labelled documents, and allowlists harmless words that share those stems.
"""

import heapq
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Container, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import sample_labelled_documents, text_or_empty
from tallyhouse.llm.logistic import fit_ridge
from tallyhouse.llm.workers import once_per_worker, map_each_value
from tallyhouse.session import materialize, scratch_scope

THRESHOLD = 0.3
SAMPLE_SIZE = 20_000

# Common English abusive terms, weighted by how likely they are to be meant abusively.
SEED_WEIGHTS = {
    **dict.fromkeys(
        (
            "asshole",
            "bastard",
            "bitch",
            "cretin",
            "dumbass",
            "fuck*",
            "go to hell",
            "idiot",
        ),
        0.9,
    ),
    **dict.fromkeys(
        ("idiots", "imbecile", "kill yourself", "moron", "morons", "scum", "scumbag"),
        0.9,
    ),
    **dict.fromkeys(
        (
            "clown",
            "disgusting",
            "dumb",
            "hate you",
            "jerk",
            "loser",
            "losers",
            "pathetic",
        ),
        0.6,
    ),
    **dict.fromkeys(("shit", "shut up", "stupid", "trash", "worthless"), 0.6),
}
# Harmless phrases that contain a seed term.
ALLOWLIST = (
    "circus clown",
    "clown fish",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "trash collection",
)

# Map Cyrillic and Greek homoglyphs, in that order, to Latin letters.
_HOMOGLYPHS = str.maketrans(
    "АВЕЅІЈКМНОРСТУХаеѕіјкморстухԁһԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχ",
    "ABESIJKMHOPCTYXaesijkmopctyxdhw" "ABEZHIKMNOPTYXaeikvoptux",
)
# Map leetspeak digits and symbols to letters. Since 1 can mean either i or l, both letters normalize to i.
_LEETSPEAK_MAP = str.maketrans("01345789@$!", "oieastbgasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")

# Smoothing added to every word count, so one match in a short text does not score like a whole page of abuse.
_EXTRA_WORDS = 20
_STEM_LENGTHS = range(4, 9)
_MIN_DOC_FREQUENCY = 3
_PRIOR_TEXTS = 2
_COVERED_TEXT_WEIGHT = 0.25


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms for toxicity scoring. A term is a word, a phrase, or a stem ending in ``*``.

    The score is ``sigmoid(intercept + slope * ln(1 + density))``, where density is the matched weight per 100 words.
    """

    weights: Mapping[str, float] = field(default_factory=SEED_WEIGHTS.copy)
    exceptions: tuple[str, ...] = ALLOWLIST
    intercept: float = -4.0
    slope: float = 8.0

    def density(self) -> Column:
        weights = dict(self.weights)
        exceptions = self.exceptions
        get_matcher = once_per_worker(lambda: _Matcher(weights, exceptions))
        return map_each_value(
            text_or_empty(), lambda text: get_matcher().density(text), "double"
        )

    def score(self) -> Column:
        return 1 / (1 + F.exp(-self.intercept - self.slope * F.log1p(self.density())))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add or replace the ``score`` column, which ranges from 0 to 1 and is higher for more toxic texts.

    The score depends only on the row's full text. Null and empty texts score the same as texts with no matches. Rows
    are scored independently without a shuffle, so null ids, duplicate rows and empty input need no special handling.
    """
    return docs.withColumn("score", lexicon.score())


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose :func:`score_toxicity` score is below the threshold, with all their columns."""
    return docs.filter(lexicon.score() < threshold)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = Lexicon(),
    sample_size: int = SAMPLE_SIZE,
) -> Lexicon:
    """Fit a lexicon to the 0/1 ``toxic`` column of ``labels``, joined on ``doc_id``.

    Without labels, the result matches ``seed_lexicon``. At most ``sample_size`` labelled documents are sampled and
    deduplicated, and the same limit applies to the candidate terms and harmless words collected. A term's weight is
    the smoothed fraction of texts containing it that are toxic. Clean texts where the term is less dense than in the
    median toxic text are downweighted, since an isolated match barely affects their score.
    """
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            sample_labelled_documents(docs, labels, "toxic", sample_size).distinct()
        )
        lexicon = _expand_lexicon(seed_lexicon, sample, sample_size)
        log_densities = sample.select(
            "label",
            F.log1p(lexicon.density()).alias("level"),
            F.xxhash64("text").alias("order"),
        )
        table = log_densities.orderBy("order", "label").limit(sample_size).toArrow()
    ones = np.ones(len(table))
    features = np.column_stack([ones, table["level"].to_numpy()])
    prior = np.array([seed_lexicon.intercept, seed_lexicon.slope])
    intercept, slope = fit_ridge(
        features, table["label"].to_numpy(), ones, 0.05, prior
    ).tolist()
    return replace(lexicon, intercept=intercept, slope=slope)


def normalize_words(text: str) -> list[str]:
    """Split text into words normalized for matching, so ``1D10T``, ``ìdіοt`` and ``idiot`` are equivalent."""
    return (
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text)
        .translate(_NORMALIZATION_TABLE)
        .split()
    )


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits and symbols within a word, excluding standalone numbers, mention prefixes and trailing ``!``."""
    after_letter, before_letter = (
        run.string[i : i + 1].isalpha() for i in (run.start() - 1, run.end())
    )
    if not (after_letter or before_letter):
        return " "
    stripped = (
        run[0]
        .lstrip("" if after_letter else "@!")
        .rstrip("" if before_letter else "@$!")
    )
    return stripped.translate(_LEETSPEAK_MAP)


class _NormalizationTable(dict):
    """Lazily populated translation table that normalizes characters, removing combining and invisible ones."""

    def __missing__(self, code_point: int) -> str:
        normalized = (
            unicodedata.normalize("NFKD", chr(code_point))
            .translate(_HOMOGLYPHS)
            .casefold()
            .replace("l", "i")
        )
        visible = (
            char
            for char in normalized
            if unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf")
        )
        self[code_point] = "".join(char if char.isalnum() else " " for char in visible)
        return self[code_point]


_NORMALIZATION_TABLE = _NormalizationTable()


def _normalize_term(term: str) -> str:
    return " ".join(normalize_words(term)) + ("*" if term.endswith("*") else "")


class _Matcher:
    """Matches terms and allowlisted phrases in one automaton. Patterns are space-padded to enforce word boundaries."""

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term, weight in [
            *weights.items(),
            *((phrase, None) for phrase in exceptions),
        ]:
            pattern = f" {_normalize_term(term)} ".removesuffix("* ")
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Return the matched weight per 100 words. For terms starting at one word, only the highest weight counts."""
        words = normalize_words(text)
        weight_by_start = {}
        allowlisted_positions = set()
        for end, (length, weight) in (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        ):
            start = end + 1 - length
            if weight is None:
                allowlisted_positions.update(range(start, end))
            else:
                weight_by_start[start] = max(weight, weight_by_start.get(start, 0))
        total = sum(
            weight
            for start, weight in weight_by_start.items()
            if start not in allowlisted_positions
        )
        return 100 * total / (len(words) + _EXTRA_WORDS)


def _expand_lexicon(
    seed_lexicon: Lexicon, sample: DataFrame, max_terms: int
) -> Lexicon:
    """Expand the seed lexicon from a labelled sample's word and stem counts. Clearly harmless words are not stemmed."""
    seed_weights = {
        _normalize_term(term): weight for term, weight in seed_lexicon.weights.items()
    }
    word_counts = materialize(_count_terms(sample, list, seed_weights))
    clean_terms = (
        word_counts.filter("surplus < 0 AND NOT is_seed")
        .orderBy("surplus", "term")
        .select("term")
    )
    harmless = {row.term for row in clean_terms.take(max_terms)}
    stem_counts = _count_terms(
        sample, partial(_extract_stems, harmless=harmless), seed_weights
    )
    candidates = word_counts.union(stem_counts).filter("is_seed OR surplus > 0")
    top_candidates = candidates.orderBy(
        F.desc("is_seed"), F.desc("surplus"), "term"
    ).take(max_terms)
    weights = _choose_terms(top_candidates, seed_weights)
    allowlisted_words = sorted(
        word for word in harmless if any(_matches_stem(term, word) for term in weights)
    )
    return replace(
        seed_lexicon,
        weights=weights,
        exceptions=(*seed_lexicon.exceptions, *allowlisted_words),
    )


def _extract_stems(words: list[str], harmless: Container[str]) -> list[str]:
    """Return prefix stems, skipping harmless words, which are allowlisted later if they match a toxic stem."""
    candidates = [word for word in words if word not in harmless]
    return [
        f"{word[:length]}*"
        for length in _STEM_LENGTHS
        for word in candidates
        if len(word) >= length
    ]


def _count_terms(
    sample: DataFrame,
    extract_terms: Callable[[list[str]], list[str]],
    seed_terms: Iterable[str],
) -> DataFrame:
    """Return the ``toxic`` text hashes and ``clean`` text count for seed terms and terms associated with one label.

    The clean count is capped at the term's total rate in clean texts divided by its median rate in toxic texts.
    """

    def compute_term_rates(text: str) -> tuple[list[str], list[int]]:
        """Return terms and their occurrences per million words, as integers so that sums are order-independent."""
        words = normalize_words(text)
        term_counts = Counter(extract_terms(words))
        rate_per_match = max(10**6 // (len(words) + _EXTRA_WORDS), 1)
        return list(term_counts), [
            count * rate_per_match for count in term_counts.values()
        ]

    term_rates = map_each_value(
        F.col("text"), compute_term_rates, "term array<string>, rate array<long>"
    ).alias("found")
    texts = sample.select("label", F.xxhash64("text").alias("hash"), term_rates)
    terms = texts.select(
        "label", "hash", F.inline(F.arrays_zip("found.term", "found.rate"))
    )
    toxic = (
        terms.filter("label = 1")
        .groupBy("term")
        .agg(F.collect_list("hash"), F.median("rate"))
    )
    clean = terms.filter("label = 0").groupBy("term").agg(F.count("*"), F.sum("rate"))
    joined = toxic.toDF("term", "toxic", "typical_rate").join(
        clean.toDF("term", "texts", "total_rate"), "term", "full"
    )
    term_stats = joined.select(
        "term",
        F.col("term").isin(*seed_terms).alias("is_seed"),
        F.sort_array(F.coalesce("toxic", F.array())).alias("toxic"),
        F.zeroifnull(
            F.least("texts", F.col("total_rate") / F.col("typical_rate"))
        ).alias("clean"),
    )
    with_surplus = term_stats.withColumn(
        "surplus", F.array_size("toxic") - F.col("clean")
    )
    return with_surplus.filter(
        F.col("is_seed") | (F.abs("surplus") >= _MIN_DOC_FREQUENCY)
    )


def _choose_terms(
    candidates: list[Row], seed_weights: Mapping[str, float]
) -> dict[str, float]:
    """Select terms by greedy set cover of the toxic texts, for as long as a term's gain outweighs its clean count.

    Every rare word in a heavily duplicated toxic text looks toxic. Set cover drops those words, because the truly
    toxic term already covers the text.
    """
    weights = dict(seed_weights)
    by_term = {row.term: row for row in candidates}
    text_weights = {text_hash: 1.0 for row in candidates for text_hash in row.toxic}

    def add_term(row: Row) -> None:
        prior = _PRIOR_TEXTS * seed_weights.get(row.term, 0)
        weights[row.term] = (len(row.toxic) + prior) / (
            len(row.toxic) + row.clean + _PRIOR_TEXTS
        )
        text_weights.update(
            {
                text_hash: text_weights[text_hash] * _COVERED_TEXT_WEIGHT
                for text_hash in row.toxic
            }
        )

    def priority(row: Row) -> tuple[float, int, str]:
        return (
            row.clean - sum(map(text_weights.get, row.toxic)),
            -len(row.term.rstrip("*")),
            row.term,
        )

    for term in seed_weights.keys() & by_term.keys():
        add_term(by_term.pop(term))
    heap = sorted(map(priority, by_term.values()))
    while heap and heap[0][0] <= -_MIN_DOC_FREQUENCY:
        queued_priority = heapq.heappop(heap)
        row = by_term[queued_priority[-1]]
        if (current_priority := priority(row)) != queued_priority:
            heapq.heappush(heap, current_priority)
        elif not any(
            _matches_stem(row.term, other) or _matches_stem(other, row.term)
            for other in weights
        ):
            add_term(row)
    return weights


def _matches_stem(stem: str, term: str) -> bool:
    return stem.endswith("*") and term.startswith(stem[:-1])
