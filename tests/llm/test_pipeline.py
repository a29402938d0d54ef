"""The corpus pipeline on the smallest tables and on tables with odd rows."""

import corpus_pipeline
from ranklane.llm.common import stored, table


def test_stages_keep_the_columns_and_take_effect(spark, odd):
    docs = table(spark, odd, "documents")
    columns, sizes = docs.dtypes, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd), "tested_stage")
        assert docs.dtypes == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0]
    assert docs.where("text is null").count() == 0
    assert docs.select("doc_id").distinct().count() == sizes[-1]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert last.select("doc_id").distinct().count() == sizes[-1]


def test_every_group_keeps_one_document_whatever_its_ids(spark):
    """The texts are made up."""
    words = lambda start: " ".join(f"w{start + i}" for i in range(60))
    rows = [(None, words(0)), (None, words(100)), (None, words(100)), (7, words(200)), (7, words(300)), (8, words(300)), (None, words(300)), (9, words(400)), (9, words(400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(words(0), None), (words(100), None), (words(200), 7), (words(300), 7), (words(400), 9)])
