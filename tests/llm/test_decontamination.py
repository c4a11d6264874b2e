import hashlib
import os
import re

from tasador.llm.decontamination import contaminated_documents, contamination, drop_contaminated


def words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(docs, items):
    """Every window of every item looked up in every document."""
    windows = {}
    for item, text in items:
        own = words(text)
        n = min(13, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[i:i + n]), set()).add(item)
    lengths, rows = {len(w) for w in windows}, []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if items_here := windows.get(tuple(own[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= items_here
        rows.append((doc, len(own), len(hit), sorted(map(str, found)), bool(hit) and 20 * len(hit) >= len(own)))
    return rows


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    found = sorted(map(tuple, contaminated_documents(spark, folder).collect()))
    assert found == sorted((d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), c) for d, n, h, i, c in rows)
    assert any(r[-1] for r in found) and not all(r[-1] for r in found)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30))
    items = [(1, long), (2, "Short item"), (3, None), (4, "..."), (5, "w3 w4"), (5, "w3 w4"), (10, long), (6, "ñu Ñu")]
    docs = [(1, f"{long} {long}"), (2, "a short, ITEM b"), (3, None), (4, ""), (5, "?!"), (6, "w3-w4 w5"), (6, "w3-w4 w5"),
            (7, " ".join(f"w{i}" for i in range(12))), (8, "x " * 50_000 + long), (9, "ñu Ñu"), (9, "ñu ñu")]
    doc_table = spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, item_id int, window int")
    item_table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(doc_table, item_table).drop("row_id")
    assert sorted(map(tuple, found.collect())) == sorted(expected(docs, items))
    assert contamination(doc_table.limit(0), item_table).count() == 0
    assert {r.n_hit for r in contamination(doc_table, item_table.limit(0)).collect()} == {0}


def test_contaminated_documents_go(spark, tmp_path):
    spark.createDataFrame([(1, "one two three")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "so one two three", 5), (2, "one two", 6), (None, None, 7)], "doc_id long, text string, repeats int")
    left = drop_contaminated(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and {r.repeats for r in left.collect()} == {6, 7}
