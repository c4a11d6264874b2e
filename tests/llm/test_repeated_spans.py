import hashlib
import os
import random
from collections import Counter

from tasador.llm.repeated_spans import match_ends, remove_repeats, unrepeated_documents


def expected(texts):
    """Count every window of 200 bytes in all texts."""
    datas = [(t or "").encode() for t in texts]
    seen = Counter(hash(d[i:i + 200]) for d in datas for i in range(len(d) - 199))
    rows = []
    for d in datas:
        gone, end, runs = bytearray(len(d)), 0, 0
        for i in range(len(d) - 199):
            if seen[hash(d[i:i + 200])] > 1:
                runs += i > end or not runs
                gone[max(i, end):i + 200] = b"\1" * (i + 200 - max(i, end))
                end = i + 200
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        rows.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return rows


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    found = sorted(map(tuple, unrepeated_documents(spark, folder).collect()))
    assert found == sorted((d.doc_id, *e) for d, e in zip(docs, expected([d.text for d in docs]), strict=True))
    assert sum(r[2] for r in found) > 0


def test_odd_texts(spark):
    # Made-up texts: passages at every offset, periodic texts, copies and edited copies.
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choices("abcdefghij é\n", k=n))
    passage, base = noise(420), noise(3000)
    texts = [None, "", "x" * 199, "x" * 200, "x" * 900, "ab" * 300, "abc" * 67, "é" * 150, noise(5000), passage[:199], base, base]
    texts += [noise(rng.randint(0, 400)) + passage[rng.randint(0, 200):][:rng.randint(190, 420)] + noise(rng.randint(0, 400)) for _ in range(60)]
    texts += [base[:i] + noise(3) + base[i + 3:] for i in range(0, 3000, 150)]
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row_id int")
    found = [tuple(r) for r in remove_repeats(docs).drop("kept").collect()]
    assert sorted(found) == sorted((i // 2, *e) for i, e in enumerate(expected(texts)))
    assert remove_repeats(docs.limit(0)).count() == 0


def test_longest_matches():
    rng = random.Random(1)
    for _ in range(200):
        letters = [0, 97, 255][:rng.randint(1, 3)]
        pieces = [bytes(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(rng.randint(1, 7))]
        seen = Counter(p[i:j] for p in pieces for i in range(len(p)) for j in range(i + 1, len(p) + 1))
        ends, start = match_ends(pieces, least=1), 0
        for piece in pieces:
            for i in range(len(piece)):
                longest = max((n for n in range(len(piece) - i + 1) if n == 0 or seen[piece[i:i + n]] > 1))
                assert min(ends[start + i] - start - i, len(piece) - i) == longest
            start += len(piece) + 1
