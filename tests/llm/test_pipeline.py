"""Tests for the corpus pipeline, using a synthetic corpus with cases for each stage to filter."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spanhouse.llm.corpus import text_buffers
from spanhouse.llm.tasks import MEGABYTE
from tests.helpers import bag, setting, table
from tests.llm.corpora import Doc, make_corpus, collect_docs, generate_text


def write_tables(spark, data_dir, docs, benchmark_items):
    make_corpus(spark, docs).write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = table(spark, "item_id long, text string", benchmark_items)
    benchmark_df.coalesce(1).write.parquet(str(data_dir / "benchmark.parquet"))


def test_each_stage_drops_only_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 30)
    clean_docs = [
        Doc(100 + n, generate_text(rng, 80), source=("a", "b", None)[n % 3])
        for n in range(60)
    ]
    clean_docs += [
        Doc(200, generate_text(rng, 40_000), source="z"),
        Doc(None, generate_text(rng, 80), None, None),
    ]
    drops_by_stage = [
        [Doc(1, None), Doc(2, ""), Doc(3, generate_text(rng, 80, "αβγδε"), None)],
        [Doc(4, clean_docs[0].text), clean_docs[1]],
        [
            Doc(300, clean_docs[2].text.upper()),
            Doc(301, f"{clean_docs[60].text} and more"),
        ],
        [
            Doc(
                5,
                f"{generate_text(rng, 50)} {benchmark_text[:90]} {generate_text(rng, 50)}",
            )
        ],
    ]
    write_tables(
        spark,
        tmp_path,
        sum(drops_by_stage, clean_docs),
        [(1, benchmark_text), (2, None)],
    )
    stage_inputs = []

    def spy_on_stage(stage):
        return lambda *args: stage_inputs.append(collect_docs(args[1])) or stage(*args)

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mix_counts = Counter(collect_docs(corpus_pipeline.run(spark, str(tmp_path))))
    assert list(map(bag, stage_inputs)) == [
        bag(sum(drops_by_stage[i:], clean_docs)) for i in range(5)
    ]
    # The long document's source cannot fill the mix alone, so all others reach the two-copy limit.
    assert mix_counts.pop(clean_docs[60]) == 1
    assert mix_counts == Counter(
        2 * [doc for doc in clean_docs if doc != clean_docs[60]]
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert (
        collect_docs(corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "mix")))
        == []
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stages_limit_arrow_batch_size(spark, tmp_path, stage):
    write_tables(spark, tmp_path, [], [])
    text = F.concat(
        F.lit(generate_text(random.Random(1), 20)), F.repeat(F.lit(" "), 100_000), "id"
    )
    labels = F.lit("xx").alias("lang"), F.lit("web").alias("source")
    df = spark.range(0, 40, 1, 1).select(
        F.col("id").alias("doc_id"), text.alias("text"), *labels
    )
    small_batch_rows, large_batch_rows = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def count_rows_by_batch_size(batches):
        for batch in batches:
            (large_batch_rows if batch.nbytes > 2 * MEGABYTE else small_batch_rows).add(
                len(batch)
            )
            yield batch

    original_conf = spark.conf.getAll
    dict(corpus_pipeline.STAGES)[stage](
        spark, df.mapInArrow(count_rows_by_batch_size, df.schema), str(tmp_path)
    )
    assert large_batch_rows.value == 0 and small_batch_rows.value >= 40
    added_conf_keys = spark.conf.getAll.keys() - original_conf
    assert not any("parquet" in key or "arrow" in key for key in added_conf_keys)


def test_preserves_buffer_size_configured_on_session(spark):
    conf_key = "parquet.block.size"
    with setting(spark, conf_key, "4096"):
        with text_buffers(spark):
            assert spark.conf.get(conf_key) == "4096"
        assert spark.conf.get(conf_key) == "4096"
