"""Test that each pipeline stage's output feeds the next stage. The email address is synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tastelab.frames import create_local_dataframe
from tastelab.llm.queries import build_packing_manifest
from tastelab.llm.tables import read_corpus_table, materialise
from tastelab.storage import exists
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import documents, make_edge_case_documents, generate_prose

ITEM = generate_prose(500, 30)


@pytest.fixture
def corpus(spark, folder_with):
    def write_corpus(rows):
        labels = [(n, 1) for n in range(60)] + [(None, 1), (1, None)]
        return folder_with(
            documents=documents(spark, rows).withColumn(
                "n_chars", length("text").cast("long")
            ),
            labels=create_local_dataframe(spark, labels, "doc_id long, quality int"),
            benchmark=create_local_dataframe(
                spark, [(1, ITEM), (None, None)], "item_id long, text string"
            ),
        )

    return write_corpus


def test_each_stage_affects_only_its_target_documents(spark, corpus):
    texts = {n: generate_prose(n, 80 + n) for n in range(100)}
    low_quality = {
        n: generate_prose(n, 90).upper().replace(" ", "!! ") for n in range(100, 125)
    }
    texts |= low_quality | {
        200: texts[7].replace(" ", "  ", 1),
        201: f"{generate_prose(201, 96)} {ITEM}",
    }
    texts[202] = f"{generate_prose(202, 150)} ann@mail.example"
    data_dir = corpus(list(texts.items()))
    docs_df = read_corpus_table(spark, data_dir, "documents")
    expected_dtypes = docs_df.dtypes

    changes = [
        dict.fromkeys(low_quality),
        {200: None},
        {201: None},
        {202: f"{generate_prose(202, 150)} [EMAIL]"},
    ]
    for (_, stage), change in zip(corpus_pipeline.STAGES[:-1], changes, strict=True):
        docs_df = materialise(stage(spark, docs_df, data_dir))
        texts = {n: text for n, text in (texts | change).items() if text}
        assert docs_df.dtypes == expected_dtypes
        expected = [(n, text, len(text)) for n, text in texts.items()]
        assert_rows_equal(docs_df.select("doc_id", "text", "n_chars"), expected)
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir),
        collect_sorted_rows(build_packing_manifest(docs_df)),
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_each_stage_handles_edge_cases_and_empty_tables(spark, corpus, rows):
    data_dir = corpus(rows)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    # Four texts with no words form one duplicate group, and one other row is an exact duplicate.
    for (_, stage), n_dropped in zip(filters, [0, 4, 0, 0], strict=True):
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.count() == max(0, len(rows) - n_dropped)
    assert pack(spark, docs_df, data_dir).filter("piece = 0").count() == len(rows)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    data_dir = corpus([(n, generate_prose(n, 9)) for n in range(9)])
    calls = []
    scratch_files = []

    def filter_even_ids(spark, docs_df, sf_dir):
        calls.append("even")
        materialised_df = materialise(docs_df)
        scratch_files.extend(materialised_df.inputFiles())
        return materialised_df.filter("doc_id % 2 = 0")

    def filter_small_ids(spark, docs_df, sf_dir):
        calls.append("small")
        if calls.count("small") == 1:
            raise InterruptedError
        return docs_df.filter("doc_id < 5")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("small", filter_small_ids)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, tmp_path)
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, data_dir, tmp_path)
        assert_rows_equal(result_df.select("doc_id"), [(0,), (2,), (4,)])
    assert calls == ["even", "small", "small"]
    assert scratch_files and not any(exists(spark, file) for file in scratch_files)
    with pytest.raises(ValueError, match="holds a run on"):
        corpus_pipeline.run(spark, corpus([]), tmp_path)


def test_pipeline_completes_on_empty_corpus(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus([]))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
