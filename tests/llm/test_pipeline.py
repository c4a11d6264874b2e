import os

import corpus_pipeline


def test_stages_hand_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    mix = corpus_pipeline.run(spark, folder).cache()
    left.append(mix.count())
    assert mix.columns == [*columns, "mix_copies"] and 0 < left[1] < left[0]
    assert mix.filter("mix_copies < 1 or text is null").count() == 0
    assert mix.select("doc_id").distinct().count() == left[1]


def test_odd_and_empty_documents(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    mix = corpus_pipeline.run(spark, odd)
    assert 0 < mix.join(docs, "doc_id", "left_semi").count() == mix.count()
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
