"""Mine hard negatives: rows of another label that an encoder finds almost as close as the positives.

Scores are exact inner products of whole-number vectors. They come from float32
matrix products: modulo a small prime each product stays within the 24 bits
that float32 holds, and the remainders by several primes settle the score
(Chinese remainder theorem). Anchors and rows meet in tiles of bounded size.
"""
from __future__ import annotations

from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.llm.vectors import matrix, with_components
from tasador.sources.tables import materialize

N_POSITIVES, N_NEGATIVES = 5, 3
#: A negative's score lies within these per cent of the positive's.
WINDOW = (50, 95)
#: Numbers in the vectors on one side of a tile, scores held at once, and columns multiplied at once.
TILE_NUMBERS, HELD_SCORES, SLICE = 1 << 19, 1 << 21, 1024


def residue_primes(width: int, largest: int) -> list[int]:
    """Primes whose products over ``width`` columns fit float32, enough of them to tell scores up to ``largest``."""
    primes, product = [], 1
    candidate = 2 * isqrt(2**24 // width) + 1
    while product <= 2 * largest:
        if candidate < 3:
            raise ValueError(f"scores up to {largest} need more primes than there are for {width} columns")
        if all(candidate % d for d in range(2, isqrt(candidate) + 1)):
            primes.append(candidate)
            product *= candidate
        candidate -= 1
    return primes


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """``x`` modulo an odd ``prime``, from -(prime - 1) / 2 on."""
    shifted = x + prime // 2
    return shifted - shifted // prime * prime - prime // 2


def exact_products(left: np.ndarray, right: np.ndarray, largest: int) -> np.ndarray:
    """Inner products of all rows of two whole-number matrices, none of them beyond ``largest`` in size."""
    scores, radix = np.zeros((len(left), len(right)), np.int64), 1
    for prime in residue_primes(min(left.shape[1], SLICE), largest):
        remainder = np.zeros(scores.shape, np.int32)
        for at in range(0, left.shape[1], SLICE):
            a, b = (_centred(side[:, at:at + SLICE], prime).astype(np.float32) for side in (left, right))
            remainder = _centred(remainder + (a @ b.T).astype(np.int32), prime)
        # The score so far is right modulo the primes before; add the multiple of their product that this one asks for.
        digit = _centred((remainder - _centred(scores, prime)) * pow(radix, -1, prime), prime)
        scores += digit * np.int64(radix)
        radix *= prime
    return scores


def _first(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row, ties by column."""
    if k < scores.shape[1]:
        ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (ranked >= np.partition(ranked, -k, axis=1)[:, -k, None])
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    among_first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[among_first], columns[among_first]


def _table(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = zip(*parts, strict=True) if parts else [[np.zeros(0, np.int64)]] * len(names)
    return pa.table({name: np.concatenate(column) for name, column in zip(names, columns, strict=True)})


def _positives_in_tile(width: int, largest: int, k: int):
    """The best ``k`` rows for each anchor of a tile that share its label."""
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("vec_id"), []
        ids, labels, right = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["components"], width)
        anchor_ids, anchor_labels, left = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), matrix(anchors["components"], width)
        for label in np.intersect1d(anchor_labels, labels):
            same, own = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
            for some in np.array_split(own, ceil(len(own) * len(same) / HELD_SCORES)):
                scores = exact_products(left[some], right[same], largest)
                a, r = _first(scores, ids[same] != anchor_ids[some, None], k)
                found.append((anchor_ids[some[a]], ids[same[r]], scores[a, r]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    return find


def _negatives_in_tile(width: int, largest: int, k: int, window: tuple[int, int]):
    """The best ``k`` rows of other labels in the window below each positive of a tile's anchors."""
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("vec_id"), []
        ids, labels, right = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["components"], width)
        anchor_ids, anchor_labels, left = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), matrix(anchors["components"], width)
        given = pc.list_value_length(anchors["positive_ids"]).to_numpy()
        positive_ids, positive_scores = (matrix(anchors[name], given.max(initial=0)) for name in ("positive_ids", "positive_scores"))
        for some in np.array_split(np.arange(len(left)), ceil(len(left) * len(right) / HELD_SCORES)) if len(right) else []:
            scores = exact_products(left[some], right, largest)
            others = labels != anchor_labels[some, None]
            for place in range(positive_ids.shape[1]):
                # Whole scores within the window: rounded up from its lower end, down from its upper end.
                low, high = -(-window[0] * positive_scores[some, place] // 100), window[1] * positive_scores[some, place] // 100
                near = others & (scores >= low[:, None]) & (scores <= high[:, None]) & (place < given[some, None])
                a, r = _first(scores, near, k)
                found.append((anchor_ids[some[a]], positive_ids[some[a], place], ids[r], positive_scores[some[a], place], scores[a, r]))
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return find


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = N_POSITIVES, n_negatives: int = N_NEGATIVES,
                        window: tuple[int, int] = WINDOW) -> DataFrame:
    """Hard negatives for the anchors among ``vectors(vec_id, embedding, label)``.

    ``is_anchor`` tells anchors by their ``vec_id``. An anchor's positives are
    its ``n_positives`` highest-scoring other rows of the same label. For each,
    the ``n_negatives`` highest-scoring rows of other labels are returned whose
    score is within ``window`` per cent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``. Ties go to the smaller id; fewer rows give fewer results.

    Rows without id or label, or with NULL or non-finite numbers in their
    vector, take no part. Of rows with one id, that of the smallest label and
    vector counts. Missing numbers at the end of a vector count as zero. Other
    columns are ignored; an empty table gives no rows. Scores too large for 55
    bits fail the query.
    """
    complete = with_components(vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL"))
    rows = materialize(
        complete.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "components")).alias("row"))
        .select("vec_id", "row.label", "row.components", is_anchor.alias("is_anchor")), "vectors")
    # No inner product is larger than the largest square sum.
    squares = F.aggregate("components", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n_rows, n_anchors, width, largest = (x or 0 for x in rows.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.size("components")), F.max(squares)).first())
    if largest >= 2**55:
        raise ValueError("the vectors' numbers are too large for exact scores")
    width, largest = max(1, width), int(largest * (1 + 1e-9)) + 1
    across, down = (max(1, ceil(n * width / TILE_NUMBERS)) for n in (n_anchors, n_rows))

    def tiles(anchors: DataFrame):
        """Anchors and rows, grouped so that each pair of them meets in one tile."""
        dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
        each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
        left = anchors.withColumn("across", dealt(across)).withColumn("down", each(down))
        right = rows.drop("is_anchor").withColumn("down", dealt(down)).withColumn("across", each(across))
        return left.groupBy("across", "down").cogroup(right.groupBy("across", "down"))

    def best(found: DataFrame, of: list[str], name: str, k: int) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.col(f"{name}_score").desc(), f"{name}_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    anchors = rows.filter("is_anchor").drop("is_anchor")
    positives = best(
        tiles(anchors).applyInArrow(_positives_in_tile(width, largest, n_positives), "anchor_id long, positive_id long, positive_score long"),
        ["anchor_id"], "positive", n_positives)
    listed = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))
    with_positives = materialize(anchors.join(
        listed.select(F.col("anchor_id").alias("vec_id"), F.col("p.positive_id").alias("positive_ids"),
                      F.col("p.positive_score").alias("positive_scores")), "vec_id"), "anchors")
    negatives = tiles(with_positives).applyInArrow(
        _negatives_in_tile(width, largest, n_negatives, window),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return best(negatives, ["anchor_id", "positive_id"], "negative", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
