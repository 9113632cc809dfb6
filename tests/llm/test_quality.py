import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.logistic import fit_lasso, sigmoid
from tallyhouse.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
    text_statistics,
)
from tallyhouse.llm.reports import quality_scores
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    compute_held_out_recall,
    generate_text,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_text_statistics_for_short_document(spark):
    (row,) = (
        documents(spark, [(1, "Ab ab ab.\n\nÉÉÉÉ 12#\nAb ab ab.")])
        .select(text_statistics())
        .first()
    )
    assert row.asDict() == pytest.approx(
        {
            "words": 8,
            "word_length": 21 / 8,
            "short_word_share": 7 / 8,
            "distinct_word_share": 5 / 8,
            "doubled_word_share": 0,
            "line_length": 7,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 2 / 3,
            "upper_case_share": 6 / 16,
            "letter_share": 16 / 21,
            "digit_share": 2 / 21,
            "punctuation_share": 2 / 21,
            "symbol_share": 1 / 21,
        }
    )


def test_logit_sums_weights_of_matching_rules(spark):
    is_long = Condition("words", 2, above=True)
    is_uppercase = Condition("upper_case_share", 0.5, above=True)
    model = RuleEnsemble(-1.0, {(is_long,): 3.0, (is_long, is_uppercase): -4.0})
    scored_df = score_quality(
        documents(spark, [(1, None), (2, "a b c"), (3, "A B C")]), model
    )
    assert [
        math.log(p / (1 - p))
        for _, p in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == pytest.approx([-1, 2, -2])
    assert str(model).endswith("-4.00 if words > 2 AND upper_case_share > 0.5")


def test_lasso_recovers_true_weights_and_zeroes_irrelevant_features():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 8)) < 0.5
    targets = rng.random(20_000) < sigmoid(
        -0.5 + 2 * features[:, 0] - 2 * features[:, 1]
    )
    intercept, weights = fit_lasso(features, targets, np.ones(20_000), penalty=0.004)
    assert [intercept, *weights[:2]] == pytest.approx([-0.5, 2, -2], abs=0.3)
    assert not weights[2:].any()


def test_learns_conjunction_from_bounded_sample(spark):
    # Only documents that are both long and uppercase are labeled low quality.
    rows = [
        (n, (str.upper if n % 2 else str)(generate_text(n, 200 if n % 4 > 1 else 20)))
        for n in range(600)
    ]
    docs_df = documents(spark, rows)
    labels_df = labels(spark, [(n, int(n % 4 != 3)) for n in range(400)])
    model = fit_rule_ensemble(docs_df, labels_df, sample_size=200)
    assert 0 < len(model.weights) < 20
    assert (
        score_quality(docs_df, model)
        .filter((F.col("score") > 0.5) == (F.col("doc_id") % 4 == 3))
        .isEmpty()
    )
    assert (
        fit_rule_ensemble(docs_df.repartition(3), labels_df, sample_size=200) == model
    )


@pytest.mark.parametrize(
    "known",
    [
        [],
        [(4, 1)],
        [(1, 0), (2, 0), (4, 1), (5, 0), (5, 1), (6, 0), (3, None), (None, 1)],
    ],
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, known):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scores = collect_sorted_rows(
        score_quality(docs_df, fit_rule_ensemble(docs_df, labels(spark, known))),
        "doc_id",
        "score",
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert score_quality(
        docs_df, fit_rule_ensemble(docs_df, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_held_out_recall_exceeds_threshold(spark, large_dir):
    assert (
        min(
            compute_held_out_recall(
                spark, quality_scores(spark, large_dir), large_dir, "quality"
            )
        )
        > 0.95
    )
