"""Tests for the built-in jobs and the pipeline on typical, edge-case and empty datasets."""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from cardwatch.llm import jobs, jobs_sql
from tests.llm.support import CONFLICTING_COLUMNS, make_edge_case_rows, generate_text
from tests.support.plans import lose_shuffle_output
from tests.support.tables import make_arrow_table, collect_multiset

SCHEMAS = {
    "documents": "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
    + "".join(f", `{name}` INT" for name in CONFLICTING_COLUMNS),
    "labels": "doc_id LONG, quality INT, toxic INT, text STRING",
    "benchmark": "item_id LONG, text STRING, words INT",
    "embeddings": "vec_id LONG, embedding ARRAY<FLOAT>",
}
PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
OUTPUT_SCHEMAS = {
    jobs.toxicity_scores: PREDICTION_SCHEMA,
    jobs.quality_scores: PREDICTION_SCHEMA,
    jobs.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    jobs.document_likelihoods: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    jobs.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    jobs.benchmark_overlap: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    jobs.document_licences: "doc_id:bigint,licences:string",
    jobs.token_digests: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    jobs.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    corpus_pipeline.run: "doc_id:bigint,n_tokens:bigint",
}


def write_corpus(folder, **tables):
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = (dict(zip(schema.names, row)) for row in tables.get(name, ()))
        pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], make_edge_case_rows()], ids=["empty", "null", "odd"]
)
def test_jobs_return_expected_schema_and_row_count(spark, tmp_path, rows):
    labels = [(doc_id, 1, 0) for doc_id, _ in rows]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels, benchmark=rows[:3])

    def check_job_output(job):
        result = job(spark.newSession(), data_dir)
        assert result.schema.simpleString().startswith(
            f"struct<{OUTPUT_SCHEMAS[job]}"
        ), job
        is_per_document = job not in (jobs.nearest_neighbours, corpus_pipeline.run)
        assert len(result.collect()) == len(rows) or (rows and not is_per_document), job

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_job_output, reversed(OUTPUT_SCHEMAS)))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES),
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP),
    ],
    ids=["repeated_passages", "benchmark_overlap"],
)
def test_job_matches_reference_sql_before_and_after_shuffle_loss(
    spark, medium_data, job, sql
):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{medium_data}/{name}.parquet"))
        expected = dict.fromkeys(connection.sql(sql).fetchall(), 1)
    result = job(spark, medium_data)
    assert collect_multiset(result) == expected
    assert lose_shuffle_output(spark) > 0
    assert collect_multiset(result) == expected


@pytest.mark.parametrize(
    ("job", "table", "agreement"),
    [
        (jobs.toxicity_scores, "labels", "predicted == toxic"),
        (jobs.quality_scores, "labels", "predicted == quality"),
        (jobs.document_languages, "documents", "lang_pred == lang"),
    ],
)
def test_held_out_accuracy_is_at_least_95_percent(
    spark, medium_data, job, table, agreement
):
    ground_truth = pq.read_table(f"{medium_data}/{table}.parquet").to_pandas()
    rows = job(spark, medium_data).toPandas().merge(ground_truth, on="doc_id")
    num_folds, fold = (5, 0) if job is jobs.quality_scores else (4, 2)
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % n) % num_folds == fold for n in rows.doc_id
    ]
    assert rows[rows.held_out].eval(agreement).mean() >= 0.95


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 600) for doc_id in range(40)}
    item = generate_text("item", 30)
    unique_text = generate_text("own", 300)
    # The insults are synthetic test data.
    dirty_docs = {
        100: f"{generate_text(100, 100)} stupid idiot, pathetic moron",
        101: clean_docs[1].upper(),
        102: f"{unique_text}\n{' '.join(clean_docs[2].split()[100:160])}",
        103: f"{generate_text(103, 200)} {item}",
    }
    documents = (clean_docs | dirty_docs).items()
    data_dir = write_corpus(tmp_path, documents=documents, benchmark=[(1, item)])
    tokenizer = Tokenizer.from_file(str(jobs.get_tokenizer_path(jobs.BPE_FILE)))

    rows = corpus_pipeline.run(spark, data_dir).collect()
    texts = {row.doc_id: tokenizer.decode(row.token_ids) for row in rows}
    assert texts == clean_docs | {102: unique_text}
    for row in rows:
        assert row.n_tokens == len(row.token_ids)
        assert (
            row.ids_sha256
            == sha256(",".join(map(str, row.token_ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
