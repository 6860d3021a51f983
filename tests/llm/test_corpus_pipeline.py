"""All stages of the corpus pipeline, one after another."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("rows", [None, 0])
def test_stages_run_from_documents_to_tokens(spark, data_root, scratch, rows):
    for name in ("documents", "benchmark"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        (table.limit(0) if rows == 0 else table).write.parquet(f"{scratch}/{name}.parquet")
    result = corpus_pipeline.run(spark, scratch)
    kept = result.select("doc_id", "decoded", "ids").collect()
    before = spark.read.parquet(f"{scratch}/documents.parquet").count()
    assert len({r.doc_id for r in kept}) == len(kept) <= before and bool(kept) == bool(before)
    assert all(r.decoded and r.ids for r in kept)


def test_ids_are_put_together_and_decoded_in_separate_stages(spark, data_root, capsys):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    corpus_pipeline.tokens(spark, docs, data_root).explain()
    plan = capsys.readouterr().out
    between = plan[plan.index("ArrowEvalPython") : plan.index("FlatMapCoGroupsInArrow")]
    assert "Exchange" in between
