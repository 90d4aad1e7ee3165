"""End-to-end tests for the five-stage corpus pipeline, with synthetic documents that exercise each stage."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meterbook.llm.jobs import read_table
from meterbook.llm.tokenizing import read_tokenizer
from meterbook.session import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_labelled_corpus,
    make_edge_case_documents,
    prose,
)

NEAR_COPY, LEAK, PRIVATE = 1001, 1002, 1003


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows, labels = make_labelled_corpus()
    benchmark_text = prose(2000, 20)
    rows += [
        (NEAR_COPY, rows[101][1] + " more"),
        (LEAK, f"{prose(2001, 80)} {benchmark_text} {prose(2002, 80)}"),
        (PRIVATE, prose(2003, 150) + " made.up@example.com"),
        *make_edge_case_documents(),
    ]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None}
            | extra_columns
            for doc_id, text in rows
        ],
        "labels": [{"doc_id": doc_id, "quality": label} for doc_id, label in labels],
        "benchmark": [{"item_id": 1, "text": benchmark_text}],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(pa.Table.from_pylist(table), path / f"{name}.parquet")
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    token_ids_by_doc = {}
    for row in (
        corpus_pipeline.run(spark, folder)
        .filter("doc_id BETWEEN 0 AND 2000")
        .orderBy("piece")
        .collect()
    ):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    clean_texts = {
        doc_id: text for doc_id, text in make_labelled_corpus()[0] if doc_id % 2
    }
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == clean_texts | {PRIVATE: prose(2003, 150) + " [EMAIL]"}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[2:]])
def test_downstream_stages_handle_unfiltered_edge_cases_and_empty_input(
    spark, folder, stage
):
    edge_case_df = read_table(spark, folder, "documents").filter(
        "doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 2000"
    )
    result_df = materialize(stage(spark, edge_case_df, folder), "stage")
    assert {row.doc_id for row in result_df.collect()} == {
        doc_id for doc_id, _ in make_edge_case_documents()
    }
    assert (
        result_df.columns == edge_case_df.columns
        or stage is corpus_pipeline.pack_sequences
    )
    assert stage(spark, edge_case_df.limit(0), folder).collect() == []
