import random
import re

import pytest
from tasador.llm.near_dedup import drop_near_duplicates, near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def expected(rows, percent):
    """Components by comparing every pair."""
    sets = [shingles(text) for _, text in rows]
    group = {doc: doc for doc, _ in rows}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, (a, _) in enumerate(rows):
        for j, (b, _) in enumerate(rows[:i]):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return sorted((doc, len(s), root(doc), root(doc) == doc) for (doc, _), s in zip(rows, sets, strict=True))


def made_up_rows():
    """Made-up texts: copies, chains of ever more edited copies, a passage that many texts share."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    passage = [word() for _ in range(40)]
    rows = [(0, ""), (1, None), (2, " \n\t"), (3, "one two"), (4, "One  TWO\n"), (5, "É un dos tres"), (6, "é un dos tres")]
    base = [word() for _ in range(150)]
    for i in range(60):
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(150)] = word()
        rows.append((100 + i, " ".join(words)))
    for i in range(60):
        rows.append((200 + i, " ".join([word() for _ in range(60)] + passage + [word() for _ in range(30)])))
    chain = [word() for _ in range(120)]
    for i in range(20):
        chain[i * 6] = word()
        rows.append((300 + i, "\n".join(chain)))
    rows += [(400 + i, rows[20][1].upper()) for i in range(30)]
    rows.append((500, " ".join(word() for _ in range(60_000))))
    return rows


@pytest.mark.parametrize("percent", [85, 80])
def test_groups_equal_all_pairs_comparison(spark, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, d, "x") for d, t in rows], "doc_id long, text string, component_id long, a string")
    found = near_duplicates(docs, percent).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, found)) == expected(rows, percent)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "a b c d e f g h i j"
    docs = spark.createDataFrame([(2, text), (2, text), (1, text), (None, text), (None, "z")], "doc_id long, text string")
    found = [tuple(r) for r in near_duplicates(docs).select("doc_id", "component_id", "kept").collect()]
    assert sorted(found, key=str) == sorted(
        [(2, 1, False), (2, 1, False), (1, 1, True), (None, None, True), (None, None, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
    left = drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, text), (None, text), (None, "z")], key=str)


def test_mix_drops_copies_that_share_81_per_cent(spark):
    words = [f"w{i}" for i in range(100)]
    edited = [f"x{i}" if i in (30, 60) else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert near_duplicates(docs).filter("kept").count() == 2
    assert [r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()] == [1]
