"""Tests for toxicity scoring. All insults are synthetic; words starting with "zorg" stand in for toxic terms."""

import zlib
from collections import Counter

import pytest

from tallyhouse.llm.reports import quality_scores, toxicity_scores
from tallyhouse.llm.toxicity import (
    Lexicon,
    drop_toxic,
    fit_lexicon,
    normalize_words,
    score_toxicity,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    compute_held_out_recall,
    generate_text,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ìdíöt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "@idiot$$$!",
    ],
)
def test_normalizes_obfuscated_words(disguised):
    assert normalize_words(disguised) == ["idiot"]


def test_numbers_are_not_normalized_to_words():
    assert normalize_words("455 of 1,000.50") == ["of"]


def test_lexicon_matches_whole_words_and_skips_exceptions(spark):
    lexicon = Lexicon(
        {"trash": 0.5, "zorg*": 1.0, "zorgan": 0.25, "go away": 2.0},
        exceptions=("trash can",),
    )
    weights = {
        "trash TR4SH": 1.0,
        "trashy ashtrash": 0.0,
        "trash, trash-can trash": 1.0,
        "zorgan zorg azorg": 2.0,
        "Go\n\naway!": 2.0,
    }
    docs_df = documents(spark, list(enumerate(weights)))
    expected = {
        text: 100 * weight / (len(normalize_words(text)) + 20)
        for text, weight in weights.items()
    }
    assert dict(docs_df.select("text", lexicon.density()).collect()) == pytest.approx(
        expected
    )


def test_toxicity_is_normalized_by_document_length(spark):
    clean_rows = [
        *EDGE_CASE_ROWS,
        (20, f"{generate_text(1, 5000)} idiot"),
        (21, "Take out the trash."),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (30, "you 5tupid l0ser"),
            (31, f"{generate_text(1, 5000)}{' moron' * 100}"),
        ],
    )
    clean_df = drop_toxic(docs_df, Lexicon())
    assert Counter(collect_sorted_rows(clean_df, "doc_id", "text")) == Counter(
        clean_rows
    )
    assert_columns_untouched(clean_df, docs_df)


def test_learns_toxic_stems_but_not_incidental_words_from_duplicated_text(spark):
    rows = [
        (
            n,
            generate_text(n, 60)
            + f" zorg{generate_text(n, 1)} zorg{generate_text(-n - 1, 1)}"
            * (n % 5 == 0),
        )
        for n in range(300)
    ]
    partial_duplicates = [
        (
            1000 + 5 * n,
            f"zorgba quartz vortex sphinx jackal waltz nymph {generate_text(n, 50)}",
        )
        for n in range(10)
    ]
    labels_df = labels(
        spark, [(n, int(n % 5 == 0)) for n, _ in rows + partial_duplicates]
    )
    lexicon = fit_lexicon(
        documents(spark, rows + partial_duplicates), labels_df, Lexicon({})
    )
    assert lexicon.weights.keys() == {"zorg*"}
    unseen_df = documents(
        spark,
        [
            (1, f"{generate_text(1, 60)} Z0RGIX zorgest"),
            (2, f"{generate_text(1, 60)} quartz vortex"),
        ],
    )
    assert collect_sorted_rows(drop_toxic(unseen_df, lexicon), "doc_id") == [(2,)]


def test_learns_stem_despite_sparse_matches_in_long_clean_documents(spark):
    toxic_rows = [
        (
            n,
            f"{generate_text(n, 40)} zorg{generate_text(n, 1)} zorg{generate_text(-n - 1, 1)}",
        )
        for n in range(20)
    ]
    clean_rows = [
        (n, f"{generate_text(n, 1500)} zorg{generate_text(n, 1)}")
        for n in range(100, 200)
    ]
    labels_df = labels(spark, [(n, int(n < 100)) for n, _ in toxic_rows + clean_rows])
    lexicon = fit_lexicon(
        documents(spark, toxic_rows + clean_rows), labels_df, Lexicon({})
    )
    assert lexicon.weights.keys() == {"zorg*"}
    assert (
        collect_sorted_rows(
            drop_toxic(documents(spark, toxic_rows + clean_rows), lexicon),
            "doc_id",
            "text",
        )
        == clean_rows
    )


def test_learns_exception_for_benign_word_with_toxic_stem(spark):
    toxic_rows = [
        (
            n,
            f"{generate_text(n, 40)} zorg{generate_text(n, 1)} zorg{generate_text(-n - 1, 1)}",
        )
        for n in range(60)
    ]
    clean_rows = [
        (n, generate_text(n, 40) + " zorgonzola zorgonzola" * (n % 20 == 0))
        for n in range(100, 300)
    ]
    labels_df = labels(spark, [(n, int(n < 100)) for n, _ in toxic_rows + clean_rows])
    lexicon = fit_lexicon(
        documents(spark, toxic_rows + clean_rows), labels_df, Lexicon({}, exceptions=())
    )
    assert (list(lexicon.weights), list(lexicon.exceptions)) == (
        ["zorg*"],
        normalize_words("zorgonzola"),
    )
    unseen_df = documents(
        spark, [(1, "Zorgonzola, more zorgonzola!"), (2, "Zorgon, you zorgon!")]
    )
    assert collect_sorted_rows(drop_toxic(unseen_df, lexicon), "doc_id") == [(1,)]


@pytest.mark.parametrize(
    "known", [[], [(1, 0), (2, 1), (4, 0), (5, 0), (5, 1), (6, None), (None, 1)]]
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, known):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scores = collect_sorted_rows(
        score_toxicity(docs_df, fit_lexicon(docs_df, labels(spark, known))),
        "doc_id",
        "score",
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert score_toxicity(
        docs_df, fit_lexicon(docs_df, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_held_out_recall_exceeds_threshold(spark, large_dir):
    clean_recall, toxic_recall = compute_held_out_recall(
        spark, toxicity_scores(spark, large_dir), large_dir, "toxic"
    )
    # The toxic recall threshold is lower because some sample documents labeled toxic are junk with no toxic terms left.
    assert clean_recall > 0.99 and toxic_recall > 0.9


@pytest.mark.parametrize("report", [toxicity_scores, quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path, report):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    flipped_labels = [
        (
            (doc_id, 1 - quality, 1 - toxic)
            if zlib.crc32(str(doc_id).encode()) % 4 == 2
            else (doc_id, quality, toxic)
        )
        for doc_id, quality, toxic in labels_df.collect()
    ]
    spark.createDataFrame(flipped_labels, labels_df.schema).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_rows(report(spark, str(tmp_path))) == collect_sorted_rows(
        report(spark, small_dir)
    )
