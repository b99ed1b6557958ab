"""The corpus jobs over whole tables: a row for every input row, folds, counts and digests; and the pipeline."""

import hashlib
import os
import re
import zlib

import pytest

import corpus_pipeline
from routecast.llm import jobs


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.mark.parametrize("job, folds, held", [(jobs.document_quality, 3, 1), (jobs.document_toxicity, 5, 0)])
def test_scores_tell_which_documents_were_held_out(spark, folder, texts, job, folds, held):
    rows = job(spark, folder).collect()
    assert {r.doc_id for r in rows} == texts.keys() and len(rows) == len(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


def test_secret_counts_and_digest(spark, folder, texts):
    kinds = {
        "assign": r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"
        r"|[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    for r in jobs.secret_spans(spark, folder).collect():
        found = {k: [m.span() for m in re.finditer(p, texts[r.doc_id]) if len(m[1]) >= least[k]] for k, p in kinds.items()}
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(len(spans) for spans in found.values())
        order = sorted((a, i, f"{k}:{a}:{b}") for i, (k, spans) in enumerate(found.items()) for a, b in spans)
        base = [text for *_, text in order]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(",")) | {""}


def test_shards_tokens_and_repeats_cover_every_document(spark, folder, texts):
    shards = jobs.balanced_shards(spark, folder).collect()
    assert {r.doc_id: r.text_crc32 for r in shards} == {i: zlib.crc32(t.encode()) for i, t in texts.items()}
    assert all(r["size"] == len(texts[r.doc_id].encode()) + 1 for r in shards)
    for shard in range(16):
        slots = sorted(r.slot for r in shards if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.over_limit == (r.n_tokens > 512) for r in jobs.document_tokens(spark, folder).collect())
    for r in jobs.repeated_passages(spark, folder).collect():
        assert r.n_bytes == len(texts[r.doc_id].encode()) and (r.n_spans == 0) == (r.n_removed == 0)
        if not r.n_removed:
            assert r.kept_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_pipeline_keeps_the_schema_until_the_last_stage(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema == docs.schema
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(rows) <= len(texts) and {r.doc_id for r in rows} <= texts.keys()
    assert all(len(r.ids) == 4 * len(r.starts) for r in rows)
