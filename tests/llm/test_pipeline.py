"""Test the pipeline on documents with known defects, and all queries on edge-case and empty data."""

import inspect
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sparkmarts.llm import queries
from sparkmarts.llm.tokens import Vocabulary
from sparkmarts.runtime.scratch import get_scratch_folder
from tests.llm import corpus
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
}


def write_data_folder(data_dir: Path, documents=(), pages=(), benchmark=()) -> str:
    pq.write_table(
        corpus.table(documents, corpus.DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(corpus.table(pages, corpus.PAGES_SCHEMA), data_dir / "pages.parquet")
    pq.write_table(
        corpus.table(benchmark, corpus.BENCHMARK_SCHEMA), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_removes_injected_defects_and_preserves_clean_documents(spark, tmp_path):
    passage = generate_text("passage", 60)
    benchmark_item = generate_text("item", 30)
    labels = dict(enumerate(["en", "de", "fr"] * 5))
    clean_texts = {n: generate_text(n, 300, lang) for n, lang in labels.items()}
    clean_texts |= {
        20: generate_text(20, 5_000),
        21: f"{generate_text(21, 200)}: {passage}. {generate_text(-21, 200)}",
    }
    dirty_texts = {
        30: None,
        31: "1234 5678",
        32: clean_texts[0],
        33: f"{clean_texts[20].upper()} more",
        34: f"{generate_text(34, 200)}, {passage}; {generate_text(-34, 200)}",
        35: f"{generate_text(35, 2_000)} {benchmark_item} {generate_text(-35, 900)}",
    }
    documents = [
        (n, text, labels.get(n)) for n, text in (clean_texts | dirty_texts).items()
    ]
    scratch_dir = Path(get_scratch_folder(spark).removeprefix("file:"))
    existing_paths = set(scratch_dir.rglob("rows-*"))
    pieces = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, documents, benchmark=[(1, benchmark_item)])
    )
    assert len(set(scratch_dir.rglob("rows-*")) - existing_paths) == 1

    token_ids_by_doc = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_str(
        Vocabulary.load(queries.TOKENIZER_FILE, 1).definition
    )
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == {
        **clean_texts,
        34: f"{generate_text(34, 200)},; {generate_text(-34, 200)}",
    }


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_input(
    spark, tmp_path, name, stage, rows
):
    docs = add_conflicting_columns(create_df(spark, rows))
    result = stage(spark, docs, write_data_folder(tmp_path))
    assert bool(result.collect()) == bool(rows)
    assert name == "packing" or result.dtypes == docs.dtypes


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert not QUERIES[name](spark, write_data_folder(tmp_path)).collect()


@pytest.mark.parametrize("name", QUERIES)
def test_query_preserves_row_count_for_all_null_rows(spark, tmp_path, name):
    null_rows = [(None, None)] * 3
    assert (
        len(
            QUERIES[name](
                spark, write_data_folder(tmp_path, null_rows, null_rows, null_rows)
            ).collect()
        )
        == 3
    )


@pytest.mark.parametrize("name", ["url_verdicts", "quality_verdicts"])
def test_url_and_quality_rules_run_without_python_udfs_or_shuffles(
    spark, small_data, capsys, name
):
    QUERIES[name](spark, small_data).explain()
    plan = capsys.readouterr().out
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "hashpartitioning")
        if node in plan
    ]
