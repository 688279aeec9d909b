"""The corpus pipeline end to end on the smallest tables."""

import corpus_pipeline
from feedlens.llm import jobs
from tests.llm.rows import none, odd


def test_stages_keep_columns_and_pack_what_is_left(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = jobs.documents(spark, tables)
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, docs, tables).columns == docs.columns
    packed = corpus_pipeline.run(spark, tables)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert packed.count() > 0


def test_copies_go_and_no_text_is_lost(spark):
    """Made-up documents; id 3 stands for two texts, of which one is a copy."""
    rows = [(1, "a b c d"), (2, "A b c d"), (3, "a b c d"), (3, "found nowhere else"), (4, "a b c d"), (None, "a b c d"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda stage: sorted((r.doc_id or 0, r.text) for r in stage(spark, docs, "").collect())
    no_id, shared = (0, "a b c d"), [(3, "a b c d"), (3, "found nowhere else")]
    assert left(corpus_pipeline.drop_copies) == [no_id, *shared, (4, "a b c d"), (6, "")]
    assert left(corpus_pipeline.drop_near_copies) == [no_id, (1, "a b c d"), *shared, (5, None)]


def test_stages_take_odd_rows_and_none(spark):
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        assert stage(spark, odd(spark), "").columns == odd(spark).columns
        assert stage(spark, none(spark), "").count() == 0
