"""Test the corpus jobs on sample tables against SQL or Python reference implementations."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from spanhouse.llm import jobs
from tests.helpers import assert_matches_sql
from tests.llm.corpora import words
from tests.llm.test_personal_data import PATTERNS
from tests.llm.test_simhash import MASK_64_BITS, fingerprint
from tests.llm.test_token_counts import load_encoder


@pytest.fixture
def run(spark, sample_dir):
    """Run a job, check its leading columns, and pair each result row with its input row."""

    def run_and_pair_rows(job, schema_prefix, table_name="documents"):
        result_df = job(spark, str(sample_dir))
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
        input_table = pq.read_table(sample_dir / f"{table_name}.parquet").sort_by(
            result_df.columns[0]
        )
        return list(
            zip(sorted(result_df.collect()), input_table.to_pylist(), strict=True)
        )

    return run_and_pair_rows


def assign_fold(doc, num_folds):
    return zlib.crc32(str(doc["doc_id"]).encode()) % num_folds


@pytest.mark.parametrize(
    "job",
    [
        jobs.report_exact_copies,
        jobs.report_repeated_passages,
        jobs.report_contamination,
    ],
)
def test_jobs_match_reference_sql(spark, sample_dir, job):
    assert_matches_sql(spark, job, sample_dir)


def test_model_outperforms_unigram_baseline_on_held_out_docs(run):
    count_fields = "n_tokens bigint, n_known bigint, train_tokens bigint"
    schema_prefix = f"doc_id bigint, held_out boolean, {count_fields}, base_score double, score double"
    rows = run(jobs.score_documents, schema_prefix)
    assert all(row.held_out == (assign_fold(doc, 10) == 0) for row, doc in rows)
    assert rows[0][0].train_tokens == sum(
        row.n_tokens for row, _ in rows if not row.held_out
    )
    assert (
        np.mean([row.score > row.base_score for row, _ in rows if row.held_out]) > 0.8
    )


def test_extracts_exact_article_text(run):
    schema_prefix = "page_id bigint, url string, text string, n_chars bigint"
    for row, page in run(jobs.extract_articles, schema_prefix, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", part)) for part in article.split("<p>")
        )
        text = "\n".join(" ".join(block.split()) for block in blocks if block.strip())
        assert row == (page["page_id"], page["url"], text, len(text))


def test_predicts_languages_of_held_out_docs(run):
    schema_prefix = "doc_id bigint, held_out boolean, lang_pred string, score double"
    rows = run(jobs.predict_languages, schema_prefix)
    assert all(row.held_out == (assign_fold(doc, 4) == 2) for row, doc in rows)
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in rows if row.held_out])
        > 0.97
    )
    assert np.mean([row.rejected for row, _ in rows]) < 0.01


def test_source_mix_upsamples_to_150_percent_of_word_count(run):
    schema_prefix = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    rows = run(jobs.plan_source_mix, schema_prefix)
    total_words = sum(len(words(doc["text"])) for _, doc in rows)
    assert sum({row.source: row.target for row, _ in rows}.values()) == pytest.approx(
        1.5 * total_words
    )
    assert sum(row.taken for row, _ in rows) == pytest.approx(
        1.5 * total_words, rel=0.05
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row, _ in rows)


def test_reports_only_unobfuscated_pii_in_sample(run):
    count_fields = ", ".join(f"n_{pii_type} bigint" for pii_type in PATTERNS)
    schema_prefix = f"doc_id bigint, {count_fields}, base_sha256 string, spans string"
    for row, doc in run(jobs.report_personal_data, schema_prefix):
        spans = ",".join(
            f"{pii_type}:{match.start()}:{match.end()}"
            for pii_type, (pattern, is_valid) in PATTERNS.items()
            for match in re.finditer(pattern, doc["text"])
            if is_valid(match[0])
        )
        digest = hashlib.sha256(spans.encode()).hexdigest()
        assert row[1:] == (
            *(spans.count(pii_type) for pii_type in PATTERNS),
            digest,
            spans,
        )


def test_formats_fingerprints_as_16_hex_digits(run):
    rows = run(
        jobs.report_near_copies,
        "doc_id bigint, fingerprint string, component_id bigint",
    )
    for row, doc in rows:
        assert row.fingerprint == f"{fingerprint(doc['text']) & MASK_64_BITS:016x}"
    assert any(row.component_id < row.doc_id for row, _ in rows)


def test_flags_documents_over_token_limit(run):
    schema_prefix = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    encode = load_encoder(jobs.TOKENIZER_FILE)
    for row, doc in run(jobs.report_token_counts, schema_prefix):
        token_count = len(encode(doc["text"]))
        assert (row.n_tokens, row.over_limit) == (token_count, token_count > 4096)
