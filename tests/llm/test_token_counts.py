import random
import time

import pytest
from pyspark.sql import functions as F
from tasador.llm.token_counts import EDITS, TokenTree, count_tokens, load_counter, rank_file, recount_tokens


@pytest.fixture(scope="module")
def count():
    with open(rank_file(), "rb") as file:
        return load_counter(file.read())


def random_text(rng, pieces):
    return "".join(rng.choice([" ", "  ", "\n", "\n\n", "\t", " ", "it's", "word", "Ünïcode", "123", "!?", "x" * 40, "日本語", " a"])
                   for _ in range(pieces))


def test_edits_give_the_count_of_the_whole_text(count):
    rng = random.Random(9)
    for _ in range(150):
        text = random_text(rng, rng.choice([0, 1, 5, 2000]))
        tree = TokenTree.build(text, count)
        for _ in range(12):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 0, 1, 7, 900]))
            new = random_text(rng, rng.choice([0, 1, 3, 300]))
            expected = text[:start] + new + text[end:]
            leaves = tree.leaf_texts(text)
            tree.replace(leaves, start, end, new, count)
            text = "".join(leaves)
            assert text == expected
            assert (tree.chars[1], tree.tokens[1]) == (len(text), count(text))


def test_edits_of_one_text_from_its_end(count):
    text = "word 12345678 " * 80_000
    tree = TokenTree.build(text, count)
    leaves, began = tree.leaf_texts(text), time.monotonic()
    for start in range(len(text) - 9, 0, -14):
        tree.replace(leaves, start, start + 8, "<n>", count)
    text = "".join(leaves)
    assert text == "word <n> " * 80_000 and (tree.chars[1], tree.tokens[1]) == (len(text), count(text))
    assert time.monotonic() - began < 60


def test_tables(spark, count):
    long = "some words of a long text " * 20_000
    rows = [(1, "one two three"), (1, "one two three"), (2, None), (3, ""), (4, long), (None, "x")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_tokens int")
    counted = count_tokens(docs)
    assert sorted((str(r.doc_id), r.n_tokens) for r in counted.collect()) == sorted((str(d), count(t or "")) for d, t in rows)
    edits = F.when(F.length("text") > 5, F.expr("array(struct(9, 13, 'xy'), struct(0, 3, null))")).cast(EDITS)
    found = {r.doc_id: r for r in recount_tokens(counted.withColumn("edits", edits)).collect()}
    assert found[1].text == " two txy" and found[2].n_encoded == 0
    assert found[4].n_tokens == count(found[4].text) and found[4].n_encoded < 3000
    assert count_tokens(docs.limit(0)).count() == 0
