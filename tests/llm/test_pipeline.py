"""The corpus pipeline over whole small tables: what each stage promises holds for what the next one reads."""

import os

import pytest

import corpus_pipeline
from feira.llm import decontamination, simhash
from tests.conftest import data_root


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_each_stage_takes_effect(spark, tmp_path, size):
    tables = os.path.join(data_root(), size)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(str(tmp_path / str(number)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(number)))
        kept[name] = docs
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == before.columns and 0 < docs.count()
            assert docs.select("doc_id").exceptAll(before.select("doc_id").distinct()).distinct().join(before, "doc_id", "left_anti").count() == 0
    groups = simhash.near_duplicates(kept["near duplicates"])
    assert groups.count() == groups.select("component_id").distinct().count()
    leaks = decontamination.leaked_passages(kept["benchmark decontamination"], benchmark)
    assert leaks.where("size(spans) > 0").count() == 0
    placed, at = sorted(kept["token files"].collect(), key=lambda r: r.start), 0
    assert len(placed) == kept["source mix"].count()
    for r in placed:
        assert r.start == at and r.n_tokens >= 1
        at += r.n_tokens
