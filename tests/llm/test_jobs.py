"""Every document job and pipeline stage runs over the small tables and keeps its promises."""

import hashlib

import pytest

import corpus_pipeline
from lumen.llm import jobs
from lumen.sources.tables import read_table


@pytest.mark.parametrize(
    "job",
    [
        jobs.personal_data, jobs.widespread_line_removal, jobs.document_quality, jobs.document_shards, jobs.quality_scores,
        jobs.near_duplicate_documents, jobs.repeated_passages,
    ],
)
def test_job_returns_every_document_once(spark, tiny, job):
    found = sorted(r.doc_id for r in job(spark, tiny).select("doc_id").collect())
    assert found == sorted(r.doc_id for r in read_table(spark, tiny, "documents").select("doc_id").collect())


def test_span_digest_covers_the_confirmed_spans(spark, tiny):
    rows = jobs.personal_data(spark, tiny).collect()
    assert any(r.n_email for r in rows) and any(r.n_ip for r in rows)
    for r in rows:
        spans = r.spans.split(",") if r.spans else []
        total = r.n_email + r.n_ip + r.n_card + r.n_phone
        assert total <= len(spans)
        if total == len(spans):
            assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()


def test_pipeline_packs_what_its_stages_keep(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, tiny).select("doc_id").distinct().collect()}
    assert packed and packed < {r.doc_id for r in docs.select("doc_id").collect()}
    leaking = {r.doc_id for r in jobs.benchmark_leaks(spark, tiny).collect()}
    assert not packed & leaking
    assert jobs.page_texts(spark, tiny).where("text <> ''").count() > 0
