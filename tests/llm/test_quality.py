import os

from tasador.llm.quality import drop_rejected, judge_quality, judged_documents


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = judge_quality(docs, labels.filter("doc_id % 2 = 0"))
    truth = labels.filter("doc_id % 2 = 1").selectExpr("doc_id", "quality = 0 as is_junk", "toxic = 1 as is_toxic")
    rows = found.join(truth, "doc_id").collect()
    clean = [r for r in rows if not r.is_junk and not r.is_toxic]
    assert sum(r.kept for r in clean) >= 0.98 * len(clean)
    for kind in ("junk", "toxic"):
        bad = [r for r in rows if r[f"is_{kind}"]]
        assert sum(not r.kept for r in bad) >= 0.9 * len(bad)


def test_sparse_sites_stay_near_the_corpus(spark):
    # Made-up texts: one site full of shouting, a tiny one with a single such text.
    calm, loud = "plain words in a quiet row of text ", "BUY!! NOW!! $$$ ### CHEAP!! *** "
    rows = [(i, (loud if i % 10 else calm) * 5 + f"n{i}", "spam" if i < 300 else "news", "en") for i in range(300)]
    rows += [(i, calm * 5 + f"n{i}", "news", "en") for i in range(300, 900)] + [(900, loud * 5, "tiny", None), (901, None, None, None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, source string, lang string, junk double")
    labels = spark.createDataFrame(
        [(i, int("BUY" not in t), 0) for i, t, *_ in rows[:899]] + [(None, None, None), (1, None, 1)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert len(found) == len(rows)
    assert not found[1].kept and not found[900].kept and found[10].kept and found[500].kept
    assert found[10].junk > found[500].junk  # the same text, from a worse site


def test_odd_tables(spark, data_root, tmp_path):
    docs = spark.createDataFrame([(1, "some text", "a", "en"), (1, "some text", "a", "en"), (None, "", None, None)],
                                 "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.kept for r in judge_quality(docs, labels).collect()] == [True] * 3
    assert judge_quality(docs.limit(0), labels).count() == 0
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert drop_rejected(spark, docs, str(tmp_path)).columns == docs.columns
    assert judged_documents(spark, os.path.join(data_root, "sf0.001")).count() == 200
