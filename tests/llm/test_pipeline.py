"""Test the corpus pipeline with synthetic documents designed to trigger each stage."""

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from riskframe.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import documents, make_edge_case_rows, generate_text

BENCHMARK_ITEM = generate_text(-1, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, folder):
    clean_texts = {i: generate_text(i, 30 * i) for i in range(2, 45)}
    dirty_texts = {
        100: generate_text(100, 80).replace(" ", "### "),
        101: clean_texts[40] + " again",
        102: f"{generate_text(102, 80)} {BENCHMARK_ITEM}",
        103: f"{generate_text(103, 80)} made.up@example.org",
    }
    docs_df = documents(spark, (clean_texts | dirty_texts).items()).withColumn(
        "n_chars", F.length("text")
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")

    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT]
        for doc_id, text in (
            clean_texts | {103: f"{generate_text(103, 80)} [EMAIL]"}
        ).items()
    }


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(dict(corpus_pipeline.STAGES), (7, 8, 12, 12)))
)
def test_stage_preserves_schema_for_edge_case_rows(spark, folder, stage, kept):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes and len(result_df.collect()) == kept


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, documents(spark, []), folder
        ).collect()
        == []
    )
