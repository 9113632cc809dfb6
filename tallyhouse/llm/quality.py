"""Text quality classification using a sparse, interpretable rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are trained on statistics of labelled texts. Every path from a root to a node is a candidate
rule, a conjunction such as ``symbol_share > 0.04 AND line_length <= 80``. Lasso logistic regression selects a few of
these rules, which are compiled into a single Spark expression that scores the corpus without a shuffle.
"""

import operator
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import sample_labelled_documents, text_or_empty
from tallyhouse.llm.logistic import fit_lasso, logit, sigmoid
from tallyhouse.llm.workers import CharacterClasses, code_points, map_each_value

SAMPLE_SIZE = 20_000

_UPPER, _OTHER_LETTER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(6)
_PROSE_PUNCTUATION = ".,;:!?'\"()-–—…‘’“”«»¿¡。，、！？"
_SENTENCE_ENDS = tuple('.!?"”»…。！？')
_MAX_SHORT_WORD_LENGTH = 3
_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2


class TextStatistics(NamedTuple):
    """Language-independent text features used by the rules. All are zero for an empty text."""

    words: float
    word_length: float
    short_word_share: float
    distinct_word_share: float
    doubled_word_share: float
    line_length: float
    repeated_line_share: float
    finished_line_share: float
    upper_case_share: float
    letter_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float


class Condition(NamedTuple):
    statistic: str
    threshold: float
    above: bool

    def holds[Values](self, statistics: Mapping[str, Values]) -> Values:
        """Evaluate the condition on NumPy arrays, or build the equivalent expression over a Spark struct."""
        return (operator.gt if self.above else operator.le)(
            statistics[self.statistic], self.threshold
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def compiled(self, statistics: Column) -> Column:
        """Return the probability of good quality as an expression over a :class:`TextStatistics` struct."""
        terms = (
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' AND '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or replace the ``score`` column with a quality score from 0 to 1, where higher is better.

    The score depends only on the full text. Null texts are scored as empty strings, using the same rules as any other.
    Rows are processed independently, so null ids, duplicate rows and empty DataFrames pass through.
    """
    return docs.withColumn("score", model.compiled(text_statistics()))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 2e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble to the 0/1 ``quality`` column of ``labels``, joined on ``doc_id``.

    Deduplicated statistics for at most ``sample_size`` labelled documents are collected to the driver. A higher
    ``penalty`` selects fewer rules. Unless both classes are present, the model has no rules and a constant score.
    """
    sample = sample_labelled_documents(docs, labels, "quality", sample_size).select(
        "label", text_statistics().alias("of")
    )
    table = (
        sample.distinct()
        .orderBy(F.xxhash64("label", "of"))
        .limit(sample_size)
        .select("label", "of.*")
        .toArrow()
    )
    targets = table["label"].to_numpy().astype(float)
    base_log_odds = float(logit((targets.sum() + 1) / (len(targets) + 2)))
    statistics = {name: table[name].to_numpy() for name in TextStatistics._fields}
    rules = list(
        dict.fromkeys(
            _generate_tree_rules(
                statistics, targets, base_log_odds, num_trees, max_depth
            )
        )
    )
    if not rules:
        return RuleEnsemble(base_log_odds, {})

    # Deduplicate rules that match the same rows, keeping the shortest, then collapse identical rows into weighted ones.
    rules_by_mask = {
        _evaluate_rule(rule, statistics).tobytes(): rule
        for rule in sorted(rules, key=len, reverse=True)
    }
    matrix = np.column_stack(
        [*(np.frombuffer(mask, bool) for mask in rules_by_mask), targets > 0]
    )
    _, unique_indices, counts = np.unique(
        np.packbits(matrix, axis=1), axis=0, return_index=True, return_counts=True
    )
    intercept, weights = fit_lasso(
        matrix[unique_indices, :-1], targets[unique_indices], counts, penalty
    )
    return RuleEnsemble(
        intercept,
        {
            rule: float(weight)
            for rule, weight in zip(rules_by_mask.values(), weights)
            if weight
        },
    )


def text_statistics() -> Column:
    """Return a struct column with the :class:`TextStatistics` of each row's full text."""
    char_classes = CharacterClasses(_classify_character)
    schema = ", ".join(f"{name} double" for name in TextStatistics._fields)
    return map_each_value(
        text_or_empty(), lambda text: _compute_statistics(text, char_classes), schema
    )


def _compute_statistics(text: str, char_classes: CharacterClasses) -> TextStatistics:
    words = text.split()
    lines = list(filter(None, map(str.strip, text.splitlines())))
    counts = np.bincount(
        char_classes(code_points(text)), minlength=_SYMBOL + 1
    ).tolist()
    letter_count = counts[_UPPER] + counts[_OTHER_LETTER]
    non_space_count = len(text) - counts[_SPACE]
    per_word, per_line, per_character = (
        1 / max(total, 1) for total in (len(words), len(lines), non_space_count)
    )
    return TextStatistics(
        words=len(words),
        word_length=non_space_count * per_word,
        short_word_share=np.count_nonzero(
            np.fromiter(map(len, words), int) <= _MAX_SHORT_WORD_LENGTH
        )
        * per_word,
        distinct_word_share=len(set(words)) * per_word,
        doubled_word_share=sum(map(operator.eq, words, words[1:])) * per_word,
        line_length=non_space_count * per_line,
        repeated_line_share=(len(lines) - len(set(lines))) * per_line,
        finished_line_share=sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        * per_line,
        upper_case_share=counts[_UPPER] / max(letter_count, 1),
        letter_share=letter_count * per_character,
        digit_share=counts[_DIGIT] * per_character,
        punctuation_share=counts[_PUNCTUATION] * per_character,
        symbol_share=counts[_SYMBOL] * per_character,
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _OTHER_LETTER
    if character.isnumeric():
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _evaluate_rule[Values](rule: Rule, statistics: Mapping[str, Values]) -> Values:
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _generate_tree_rules(
    statistics: Mapping[str, np.ndarray],
    labels: np.ndarray,
    base_log_odds: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Fit boosted trees with logistic loss and yield the path to every node. Each tree samples half the features."""
    rng = np.random.default_rng(0)
    margins = np.full(len(labels), base_log_odds)
    for _ in range(num_trees):
        probs = sigmoid(margins)
        residuals, feature_names = (
            labels - probs,
            rng.permutation(list(statistics))[::2].tolist(),
        )
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            node_statistics = {name: statistics[name][rows] for name in feature_names}
            if len(path) < max_depth and (
                split := _find_best_split(node_statistics, residuals[rows])
            ):
                for condition in (
                    Condition(*split, above=False),
                    Condition(*split, above=True),
                ):
                    nodes.append(
                        ((*path, condition), rows[condition.holds(node_statistics)])
                    )
                    yield *path, condition
            else:
                margins[rows] += (
                    _LEARNING_RATE
                    * residuals[rows].sum()
                    / (probs[rows] @ (1 - probs[rows]) + 1)
                )


def _find_best_split(
    statistics: Mapping[str, np.ndarray], residuals: np.ndarray
) -> tuple[str, float] | None:
    """Return the statistic and threshold that most reduce residual variance, or ``None`` if no valid split does."""
    if len(residuals) < 2 * _MIN_LEAF_ROWS:
        return None
    n_left = np.arange(1, len(residuals))
    n_right = len(residuals) - n_left
    best_split, best_gain = None, 1e-12
    for name, values in statistics.items():
        order = np.argsort(values)
        sorted_values = values[order]
        is_valid = (sorted_values[:-1] < sorted_values[1:]) & (
            np.minimum(n_left, n_right) >= _MIN_LEAF_ROWS
        )
        gains = (
            is_valid
            * np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2
            * (1 / n_left + 1 / n_right)
        )
        if gains[split_index := gains.argmax()] > best_gain:
            best_split = (
                name,
                float(sorted_values[split_index : split_index + 2].mean()),
            )
            best_gain = gains[split_index]
    return best_split
