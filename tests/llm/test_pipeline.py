"""End-to-end pipeline tests on synthetic documents, and empty-input tests for every query."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from airshed.llm import queries
from airshed.llm.__main__ import main
from airshed.llm.encoding import resolve_vocabulary_path
from airshed.sources.scratch import materialize
from tests.llm.corpus import make_documents_df, generate_text


@pytest.fixture(scope="module")
def empty_corpus(spark, small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        table_df = queries.read_table(spark, small_dir, name)
        table_df.limit(0).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # The low-quality text, toxic terms and password are synthetic test data.
    clean = {n: generate_text(n, 150) for n in range(200)}
    low_quality = {
        n: generate_text(n, 80).replace(" ", " ### ") for n in range(200, 260)
    }
    toxic = {
        n: generate_text(n, 150).replace(" ", " grawlix ", 2) for n in range(260, 320)
    }
    long_text = generate_text(400, 9000)
    duplicates = {401: long_text + " indeed", 402: clean[3], 403: long_text}
    with_secrets = {
        500: f"{generate_text(500, 150)} password=made-up-1234 {generate_text(501, 20)}"
    }
    texts = {
        **clean,
        **low_quality,
        **toxic,
        400: long_text,
        **duplicates,
        **with_secrets,
    }
    docs_df = make_documents_df(spark, [*texts.items(), (5, clean[5])]).withColumn(
        "n_chars", length("text")
    )
    labels = [
        (n, int(n not in low_quality), int(n in toxic)) for n in range(320) if n % 4
    ]
    labels_df = spark.createDataFrame(labels, ["doc_id", "quality", "toxic"])
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    expected_dtypes, remaining_ids = docs_df.dtypes, set(texts)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), removed in zip(
        filters, [low_quality, toxic, duplicates, {}], strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        remaining_ids -= set(removed)
        assert docs_df.dtypes == expected_dtypes
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    assert docs_df.count() == len(remaining_ids)

    texts[500] = texts[500].replace("password=made-up-1234", "[SECRET]")
    tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path(queries.TRAINING_TOKENIZER_FILE)
    )
    token_ids = {doc_id: [] for doc_id in remaining_ids}
    for chunk in pack(spark, docs_df, str(tmp_path)).orderBy("start").collect():
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert token_ids == {n: tokenizer.encode(texts[n]).ids + [1] for n in remaining_ids}


def test_pipeline_handles_null_and_empty_texts_without_labels(
    spark, tmp_path, empty_corpus
):
    rows = [(1, None), (2, ""), (3, "some words"), (3, "some words"), (None, "no id")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    queries.read_table(spark, empty_corpus, "labels").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((chunk.doc_id, chunk.length) for chunk in chunks) == [(1, 1), (3, 3)]


@pytest.mark.parametrize("query", [*queries.QUERIES.values(), corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["secret_findings", "--data", small_dir, "--output", f"{tmp_path}/result"])
    document_count = queries.read_table(spark, small_dir, "documents").count()
    assert spark.read.parquet(f"{tmp_path}/result").count() == document_count
