import os

import corpus_pipeline
from pyspark.sql import functions as F

from coffer.operators.stage import stage


def test_stages_keep_columns_and_remove_copies(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    counts = [docs.count()]
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(step(spark, docs, tables).collect(), docs.schema)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] >= counts[3] > 0
    tokens = corpus_pipeline.tokenise(spark, docs, tables)
    assert tokens.where(F.size("token_ids") == 0).count() <= docs.where("trim(text) = '' or text is null").count()
    assert tokens.count() == counts[-1]


def test_whole_run(spark, data_dir):
    assert corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001")).count() > 0


def test_tokens_keep_the_training_order(spark):
    # Made-up texts that grow along the order, so that the first files are the smallest and are read last.
    docs = spark.range(400).selectExpr("id as doc_id", "repeat(concat('word', id, ' '), cast(id as int) + 1) as text", "'web' as source")
    mix = stage(docs.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id"))
    assert [r.doc_id for r in mix.collect()] != list(range(400))
    for given in (mix, docs):
        tokens = corpus_pipeline.tokenise(spark, given, "").orderBy("position").select("position", "doc_id").collect()
        assert [tuple(r) for r in tokens] == [(i, i) for i in range(400)]
