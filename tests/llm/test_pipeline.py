from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rigline.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    needs_tokenizers,
    make_document_rows,
    random_text,
    table,
)

pytestmark = needs_tokenizers


def test_each_stage_receives_previous_stage_output(spark, tmp_path, monkeypatch):
    clean = [random_text(n, 200) for n in range(30)]
    # Synthetic cases for the filters: an outlier, a duplicate with extra whitespace, a near-duplicate.
    injected = [
        clean[0].replace(" ", "%% "),
        clean[1].replace(" ", "  "),
        replace_random_words(clean[2], 0, 1),
    ]
    rows = make_document_rows(clean + injected) + EDGE_CASE_ROWS
    docs = table(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stage_inputs = []

    def with_input_recording(step):
        def record_and_apply(spark, input_df, data_dir):
            assert input_df.columns == docs.columns
            stage_inputs.append(
                Counter(row["doc_id"] for row in input_df.select("doc_id").collect())
            )
            return step(spark, input_df, data_dir)

        return record_and_apply

    stages = [
        (name, with_input_recording(step)) for name, step in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()

    raw, filtered, exact_deduped, near_deduped, mixed = stage_inputs
    assert raw - filtered == Counter([30, 9001, 9002, 9003, 9004, 9005, 9007])
    assert filtered - exact_deduped == Counter([1, 9008, None, 2**63 - 1])
    assert exact_deduped - near_deduped == Counter([32])
    assert {mixed[doc_id] for doc_id in near_deduped if doc_id != 9009} == {1, 2}
    assert Counter(row["doc_id"] for row in tokens) == mixed
    assert all(row["n_tokens"] >= 60 for row in tokens)


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_table(spark, name, step):
    assert step(spark, stage(table(spark, [])), "no tables").collect() == []


def test_tokenisation_preserves_mix_order(spark):
    docs = table(spark, make_document_rows(random_text(n, 30) for n in range(600)))
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "no tables")
    expected = mixed.select("doc_id", F.spark_partition_id()).collect()
    tokens = corpus_pipeline.tokenise(spark, stage(mixed), "no tables")
    assert (
        tokens.sort("shard", "position").select("doc_id", "shard").collect() == expected
    )
    assert len({shard for _, shard in expected}) > 3
    unstaged_row = corpus_pipeline.tokenise(spark, docs, "no tables").first()
    assert (unstaged_row["shard"], unstaged_row["position"]) == (None, None)
