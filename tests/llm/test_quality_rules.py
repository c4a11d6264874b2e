import os
import re
from collections import Counter

from tasador.llm.quality_rules import apply_rules, ruled_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def measured(r):
    return r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = ruled_documents(spark, folder).collect()
    assert {r.doc_id: measured(r) for r in rows} == {doc: expected(text) for doc, text in texts.items()}
    assert not any(r.kept and r.base_failed for r in rows)


def test_template_documents_go_but_the_first(spark):
    template = "\n".join("site menu line %d with some words" % i for i in range(10))
    own = " ".join(f"own{i}" for i in range(60))
    rows = [(i, template.upper() if i % 2 else template, "a") for i in range(30)]
    rows += [(i, f"{template}\n{own} {i}", "a") for i in range(30, 40)]
    rows += [(i, template, "b") for i in range(40, 45)]
    rows += [(50, None, "b"), (51, "", None), (52, "é ü\n\n é ü \né ü", None), (52, "é ü\n\n é ü \né ü", None), (None, "x " * 90_000, "a")]
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "doc_id long, text string, source string, words int, key string")
    found = apply_rules(docs).collect()
    assert len(found) == len(rows)
    kept = {r.doc_id for r in found if r.kept}
    assert kept == {0, *range(30, 45)}
    texts = {r[0]: r[1] for r in rows}
    assert all(measured(r) == expected(texts[r.doc_id]) for r in found)
    assert apply_rules(docs.limit(0)).count() == 0
