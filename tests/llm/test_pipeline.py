import corpus_pipeline
from starmart.llm.common import table


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = table(spark, odd, "documents")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.persisted(stage(spark, docs, odd), "stage")
        assert docs.columns == columns, name
        assert 0.6 * count < docs.count() <= count, name
        count = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id", "start").distinct().count() >= count - 20


def test_stages_on_odd_and_empty_tables(spark, sf0001, odd_docs, no_docs):
    for docs in (odd_docs.withColumnRenamed("length", "n_chars"), no_docs):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, sf0001)
        docs.count()
