"""Test the quality classifier's held-out accuracy, class prior estimate and risk minimisation."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tastelab.frames import create_local_dataframe
from tastelab.llm import queries
from tastelab.llm.quality import (
    SCARCITY_PENALTY,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tastelab.llm.tables import read_corpus_table
from tastelab.llm.text_features import text_features
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)


def ids(spark, values):
    return with_conflicting_columns(
        create_local_dataframe(spark, zip(values), "doc_id long")
    )


def make_mixed_quality_documents(n_good, n_bad):
    """Return clean documents with the lowest ids, then documents degraded in one of three ways."""
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: "buy now " * 60,
    ]
    texts = [generate_prose(n, 60 + n % 90) for n in range(n_good + n_bad)]
    return [
        (n, text if n < n_good else corruptions[n % 3](text))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("data", ["tiny_dir", "small_dir"])
def test_predicts_held_out_labels(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert len(scores) == len(read_table_rows(data_dir, "documents", "doc_id"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.5)
    labels = read_table_rows(data_dir, "labels", "doc_id", "quality")
    labels = [
        (doc_id, quality) for doc_id, quality in labels if scores[doc_id].held_out
    ]
    for quality in (0, 1):
        assert (
            np.mean([scores[n].predicted == q for n, q in labels if q == quality])
            >= 0.9
        )


def test_scores_depend_only_on_text_and_positive_training_labels(
    spark, tiny_dir, folder_with
):
    docs_df, labels_df = (
        read_corpus_table(spark, tiny_dir, name) for name in ("documents", "labels")
    )
    quality = when(queries.is_in_fold(1, 3), 1 - col("quality")).when(
        col("quality") == 1, 1
    )
    modified_dir = folder_with(
        documents=docs_df.withColumns(
            {"lang": lit("xx"), "source": lit("xx")}
        ).repartition(4),
        labels=labels_df.withColumn("quality", quality),
    )
    expected = collect_sorted_rows(queries.quality_scores(spark, tiny_dir))
    assert_rows_equal(queries.quality_scores(spark, modified_dir), expected)


@pytest.mark.parametrize("n_good", [180, 480])
def test_estimates_prior_and_keeps_unlabelled_positives(spark, as_if_large, n_good):
    rows = make_mixed_quality_documents(n_good, 600 - n_good)
    docs_df = documents(spark, rows)
    model = fit_quality_model(docs_df, ids(spark, range(0, n_good, 4)))
    assert model.prior == pytest.approx(n_good / 600, abs=0.05)
    assert_rows_equal(
        drop_low_quality(docs_df, model),
        [(*row, *CONFLICTING_COLUMNS) for row in rows[:n_good]],
    )


def test_fitted_weights_locally_minimise_non_negative_risk(spark):
    docs_df = documents(spark, make_mixed_quality_documents(200, 100))
    trusted_ids = np.arange(0, 200, 5)
    model = fit_quality_model(docs_df, ids(spark, trusted_ids.tolist()), penalty=1e-4)
    features = [
        row[1]
        for row in collect_sorted_rows(
            docs_df.select("doc_id", text_features(col("text")))
        )
    ]

    def compute_risk(weights):
        margins = features @ weights[:-1] + weights[-1]
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        negative_risk = (
            negative_loss.mean() - model.prior * negative_loss[trusted_ids].mean()
        )
        l2_penalty = (
            (1e-4 + SCARCITY_PENALTY / len(trusted_ids)) * (weights[:-1] ** 2).sum() / 2
        )
        return (
            model.prior * positive_loss[trusted_ids].mean()
            + max(0, negative_risk)
            + l2_penalty
        )

    fitted_weights = np.array(model.weights)
    rng = np.random.default_rng(10)
    steps = rng.normal(size=(3_000, len(fitted_weights))) * rng.choice(
        [0.01, 0.1, 1], (3_000, 1)
    )
    assert (
        min(compute_risk(fitted_weights + step) for step in steps)
        > compute_risk(fitted_weights) - 1e-4
    )


def test_edge_cases_are_scored_and_identical_texts_score_equally(spark):
    rows = make_mixed_quality_documents(60, 20) + make_edge_case_documents()
    scores = collect_sorted_rows(
        score_quality(documents(spark, rows), ids(spark, [None, 1, -5, *range(30)]))
    )
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert scores_by_id[1001] == scores_by_id[1002]
    assert scores_by_id[1006] > 0.5


def test_rejects_nothing_without_trusted_documents(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    assert_rows_equal(score_quality(docs_df, ids(spark, [])), [(1, 0.5), (2, 0.5)])
    assert score_quality(documents(spark, []), ids(spark, [1])).isEmpty()


def test_keeps_all_documents_in_high_quality_corpus(spark):
    docs_df = documents(spark, make_mixed_quality_documents(200, 0))
    assert (
        drop_low_quality(
            docs_df, fit_quality_model(docs_df, ids(spark, range(50)))
        ).count()
        == 200
    )
