import hashlib
import math
import os

import numpy as np
import pytest

from tasador.llm.vector_codes import coded_vectors, compress_vectors


def expected(rows, n_parts=16, n_entries=64):
    """Codes and errors by comparing every part with every entry, and all codebook numbers."""
    usable = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
                    if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = max(len(v) for _, v in usable)
    size = -(-size // n_parts)
    parts = np.array([v + [0] * (size * n_parts - len(v)) for _, v in usable]).reshape(len(usable), n_parts, size)
    books = parts[:n_entries].copy()

    def assign():
        far = ((parts[:, None] - books) ** 2).sum(3)
        return far.argmin(1), far.min(1).sum(1)

    for _ in range(2):
        codes, _ = assign()
        for part in range(n_parts):
            for entry in range(len(books)):
                own = parts[codes[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(0) // len(own)
    codes, errors = assign()
    return ([(i, bytes(c.astype(np.uint8).tolist()), e) for (i, _), c, e in zip(usable, codes, errors, strict=True)],
            books.transpose(1, 0, 2))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_vectors(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    codes, books = expected(rows)
    found = coded_vectors(spark, path).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in found) == [(i, code.hex(), error) for i, code, error in codes]
    labels = {i: label for i, _, label in rows}
    assert all(r.label_error == sum(e for i, _, e in codes if labels[i] == labels[r.vec_id]) for r in found)
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}


def test_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=5).round(1)], None if i % 3 else i % 2) for i in range(40)]
    rows += [(i + 40, rows[i][1], 1) for i in range(10)] + [(60, None, 1), (61, [1.0, None], 1), (62, [float("nan")], 1), (63, [0.5], 1), (64, [], 1)]
    table = spark.createDataFrame([(*r, b"x", 1) for r in rows], "vec_id long, embedding array<double>, label int, code binary, n int")
    coded, books = compress_vectors(table, n_parts=2, n_entries=7)
    codes, expected_books = expected(rows, 2, 7)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == codes
    assert (np.stack(books) == expected_books).all()
    coded, _ = compress_vectors(table.limit(0))
    assert coded.count() == 0
    coded, _ = compress_vectors(table.limit(3).unionAll(table.limit(3)))
    assert coded.count() == 6
