"""Tests for the corpus jobs and the end-to-end pipeline, run against a folder of tables."""

import random
import runpy
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bestiary.llm import queries
from bestiary.llm.token_files import read_token_files
from bestiary.storage.scratch import materialize
from bestiary.twins import get_reference_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_words,
    deduplicate_by_id,
    read_sample_rows,
)
from tests.support.compare import assert_tables_equal
from tests.support.tables import create_df, rows_of


def write_tables(spark, folder, docs, labels=(), items=()):
    tables = {
        "documents": documents(spark, docs, ", source string"),
        "labels": create_df(spark, "doc_id bigint, toxic int", labels),
        "benchmark": create_df(spark, "item_id bigint, text string", items),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [queries.repeated_passages, queries.similar_documents])
def test_job_matches_reference_sql(spark, samples, job):
    with duckdb.connect() as connection:
        connection.read_parquet(str(samples / "sf0.01" / "documents.parquet")).to_view(
            "documents"
        )
        expected = connection.sql(get_reference_sql(job)).to_arrow_table()
    assert_tables_equal(job(spark, samples / "sf0.01").toArrow(), expected)


def test_flags_sample_documents_containing_benchmark_items(spark, samples):
    folder = samples / "sf0.01"
    items = [text for (text,) in read_sample_rows(folder, "benchmark", "text")]
    docs = read_sample_rows(folder, "documents", "doc_id", "text")
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in docs
    )
    report_df = queries.benchmark_contamination(spark, folder)
    assert rows_of(report_df, "doc_id", "contaminated") == expected


def test_token_export_reports_checksum_per_document(spark, samples):
    tokenizer = Tokenizer.from_file(queries.default_vocabulary())
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_sample_rows(samples / "sf0.001", "documents", "doc_id", "text")
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows_of(queries.token_export(spark, samples / "sf0.001")) == expected


def test_each_stage_removes_exactly_its_injected_documents(spark, tmp_path, target):
    rng = random.Random(17)
    item = generate_words(rng, 30)
    texts = [generate_words(rng, 150) for _ in range(200)]
    # The insults are made up for the test.
    injected = {
        "toxicity": {
            300 + n: generate_words(rng, 100) + ["gribble", "snerk"] for n in range(40)
        },
        "near_duplicates": {
            400 + n: apply_random_edits(rng, texts[n % 5], n % 2) for n in range(20)
        },
        "decontamination": {
            500 + n: generate_words(rng, 150) + apply_random_edits(rng, item, n)
            for n in range(3)
        },
    }
    words_by_id = dict(enumerate(texts)) | {
        n: words for stage_docs in injected.values() for n, words in stage_docs.items()
    }
    rows = [
        (doc_id, " ".join(words), f"source{doc_id % 3}")
        for doc_id, words in words_by_id.items()
    ]
    rows += [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS]
    labels = [(doc_id, int(doc_id in injected["toxicity"])) for doc_id in words_by_id]
    folder = write_tables(spark, tmp_path, rows, labels, [(1, " ".join(item))])

    docs_df, expected_ids = queries.read_table(spark, folder, "documents"), set(
        deduplicate_by_id(rows)
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        id_counts = Counter(
            doc_id for (doc_id,) in rows_of(docs_df, "doc_id") if doc_id is not None
        )
        if name in injected:
            expected_ids -= injected[name].keys()
            assert id_counts.keys() == expected_ids
    assert id_counts.keys() <= expected_ids and set(id_counts.values()) == {1, 2}

    report_df = corpus_pipeline.run(spark, folder, target)
    assert rows_of(report_df, "doc_id") == rows_of(docs_df, "doc_id")
    assert read_token_files(spark, target).count() == id_counts.total()


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert rows_of(corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))) == []


def test_cli_runs_corpus_job(spark, tmp_path, monkeypatch):
    np.array([7, 7, 0, 0], "<u2").tofile(tmp_path / "tokens.bin")
    output = str(tmp_path / "counts")
    monkeypatch.setattr(
        "sys.argv", ["", "flat_token_counts", str(tmp_path), "0", "--output", output]
    )
    runpy.run_module("bestiary.llm", run_name="__main__")
    assert rows_of(spark.read.parquet(output), "document_no", "n_tokens") == [
        (0, 3),
        (1, 1),
    ]
