"""Judge documents by a text classifier and by the site they come from.

The classifier gives each text's evidence, as log-odds, of being junk and of
being toxic. How common both are on the text's site, and in its section of the
site, is estimated from all documents by hierarchical empirical Bayes: a
section's rate is shrunk towards its site's, a site's towards the corpus's, the
more the fewer documents there are. Prior odds and evidence together decide.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.words import running_sums, spans_hashed, text_chunks, words_of
from tasador.sources.tables import materialize, read_table

#: The classifier is fitted on so many labelled documents at most, and keeps so many words.
MAX_LABELLED, MAX_WORDS = 20_000, 5_000
#: Words, and their first bytes so that inflected forms count together, tell toxic texts
#: when they are in this share of the toxic documents and so much rarer in others.
WORD_SHARE, WORD_LIFT = 0.02, 30
STEM_BYTES = (5, 7)
#: The words of a text with more different ones than this say less about its label.
TYPICAL_WORDS = 500

TARGETS = ("junk", "toxic")
#: Log-odds of either where the labels can't tell.
RARE = -4.6
_LETTERS = np.zeros(256, bool)
for _first, _last in ((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _LETTERS[_first:_last + 1] = True
#: Byte classes whose share of a text tells its shape.
_CLASSES = [np.isin(np.arange(256), list(c.encode())) for c in (
    "#*$%&|<>", "!?", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "\n")]
_STEPS = np.array([0.0001, 0.002, 0.005, 0.01, 0.02, 0.04, 0.08, 0.15, 0.3, 0.6])
_SHAPE_TOKENS = 16 * (len(_CLASSES) + 3)


def _tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """Per range of texts: their shape tokens (a row each), and text numbers and hashes of words and of stems."""
    for _, data, offsets in text_chunks(column):
        words = words_of(data, offsets, _LETTERS)
        length, n_words = np.diff(offsets), np.diff(words.first)
        text = np.repeat(np.arange(len(length)), n_words)
        in_texts = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
        shares = [in_texts(c[data]) / np.maximum(length, 1) for c in _CLASSES]
        again = np.zeros(len(text), bool)
        again[1:] = (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1])
        shares.append(np.bincount(text, again, len(length)) / np.maximum(n_words, 1))
        steps = [np.searchsorted(_STEPS, share, "right") for share in shares]
        steps.append(np.minimum(np.log2(n_words + 1).astype(int), 15))
        steps.append(np.minimum(length // np.maximum(n_words, 1), 15))
        hashed, sums = [(text, words.hash.view(np.int64))], running_sums(data)
        for size in STEM_BYTES:
            long = words.end - words.start > size
            start = words.start[long]
            hashed.append((text[long], spans_hashed(sums, start, start + size).view(np.int64)))
        yield np.stack([16 * i + step for i, step in enumerate(steps)], axis=1), hashed


def _list_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes, ends, found = [], [0], [np.zeros(0, np.int64)]
        for shape, hashed in _tokens(batch.column("text")):
            shapes += shape.tolist()
            places = [np.searchsorted(text, np.arange(len(shape) + 1)) for text, _ in hashed]
            for i in range(len(shape)):
                found.append(np.unique(np.concatenate(
                    [hashes[at[i]:at[i + 1]] for (_, hashes), at in zip(hashed, places, strict=True)])))
                ends.append(ends[-1] + len(found[-1]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("junk"), batch.column("toxic"), pa.array(shapes, pa.list_(pa.int32())),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))],
            ["junk", "toxic", "shape", "words"])


@dataclass
class Classifier:
    """Log-odds that shape tokens give for junk, and words for toxicity, beside the labels' own odds."""

    base: dict[str, float]
    shapes: np.ndarray
    words: dict[int, float]
    no_word: float


def _log_odds(some: float, others: float) -> float:
    return float(np.log(some + 0.5) - np.log(others + 0.5))


def _logistic(shapes: np.ndarray, junk: np.ndarray) -> np.ndarray:
    """Weights of the shape tokens, then the constant, of a ridge logistic regression."""
    rows = np.zeros((len(shapes), _SHAPE_TOKENS + 1))
    np.put_along_axis(rows, shapes, 1, axis=1)
    rows[:, -1] = 1
    weights, ridge = np.zeros(rows.shape[1]), np.full(rows.shape[1], 0.5)
    ridge[-1] = 1e-6
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (junk - chance) - ridge * weights
        weights += np.linalg.solve((rows.T * (chance * (1 - chance))) @ rows + np.diag(ridge + 1e-6), gradient)
    return weights


def fit_classifier(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Classifier:
    """Learn from labelled documents what junk looks like and which words are toxic.

    ``labels(doc_id, quality, toxic)`` may hold any number of rows; the
    ``max_labelled`` that come first by hash of ``doc_id`` are used. Without
    labels of both kinds the classifier gives no evidence.
    """
    sample = (labels.filter("doc_id is not null and quality is not null and toxic is not null").select(
        F.col("doc_id").alias("labelled_id"), (F.col("quality") == 0).cast("int").alias("junk"),
        (F.col("toxic") == 1).cast("int").alias("toxic")).orderBy(F.xxhash64("labelled_id"), "junk", "toxic").limit(max_labelled))
    labelled = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")).select("junk", "toxic", "text")
    rows = materialize(labelled.mapInArrow(
        _list_tokens, "junk int, toxic int, shape array<int>, words array<long>"), "labelled")
    count = {(r.junk, r.toxic): r["count"] for r in rows.groupBy("junk", "toxic").count().collect()}
    ones = {"junk": sum(n for (j, _), n in count.items() if j), "toxic": sum(n for (_, t), n in count.items() if t)}
    total = sum(count.values())
    known_kinds = {t: 0 < ones[t] < total for t in TARGETS}
    base = {t: _log_odds(ones[t], total - ones[t]) if known_kinds[t] else RARE for t in TARGETS}
    model = Classifier(base, np.zeros(_SHAPE_TOKENS), {}, 0.0)
    if known_kinds["junk"]:
        shown = rows.select("junk", "shape").orderBy("junk", "shape").limit(2 * max_labelled).toPandas()
        *weights, constant = _logistic(np.stack(shown["shape"]), shown["junk"].to_numpy())
        # Every text has one token of each kind, so the constant's surplus can go to those of one kind.
        model.shapes = np.array(weights)
        model.shapes[:16] += constant - model.base["junk"]
    if known_kinds["toxic"]:
        weight = F.least(F.lit(1.0), TYPICAL_WORDS / F.size("words"))
        sums = rows.select("toxic", weight.alias("weight"), F.explode("words").alias("word")).groupBy("word").agg(
            *(F.sum(F.when(F.col("toxic") == t, F.col("weight")).otherwise(0)).alias(f"in{t}") for t in (0, 1)))
        odds = F.log((F.col("in1") + 0.5) / (ones["toxic"] + 1)) - F.log((F.col("in0") + 0.5) / (total - ones["toxic"] + 1))
        words = (sums.filter(F.col("in1") >= max(2, WORD_SHARE * ones["toxic"])).select("word", "in1", odds.alias("odds"))
                 .filter(F.col("odds") >= float(np.log(WORD_LIFT))).orderBy(F.desc("odds"), "word").limit(MAX_WORDS))
        model.words = {r.word: r.odds for r in words.collect()}
        known = F.array(*map(F.lit, model.words)).cast("array<long>")
        without = {r.toxic: r["count"] for r in rows.filter(~F.arrays_overlap("words", known)).groupBy("toxic").count().collect()}
        model.no_word = _log_odds(without.get(1, 0), without.get(0, 0)) - model.base["toxic"]
    return model


def _scorer(model: Classifier) -> Callable:
    known = np.array(sorted(model.words), np.int64)
    word_odds = np.array([model.words[w] for w in known.tolist()])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            junk, toxic = [np.zeros(0)], [np.zeros(0)]
            for shapes, hashed in _tokens(batch.column("text")):
                junk.append(model.shapes[shapes].sum(axis=1))
                # The strongest word decides: its forms and stems say the same thing again.
                odds = np.zeros(len(shapes))
                for text, hashes in hashed if len(known) else []:
                    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    hit = known[place] == hashes
                    np.maximum.at(odds, text[hit], word_odds[place[hit]])
                toxic.append(np.where(odds > 0, odds, model.no_word))
            columns = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(np.concatenate(junk)), pa.array(np.concatenate(toxic))],
                [*columns, "junk", "toxic"])
    return score


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _rates(counts: DataFrame, parent: dict[str, Column]) -> dict[str, Column]:
    """Rates of ``counts(n, junk, toxic)`` rows, shrunk to their parents' rates.

    How strongly is set by how much the rows differ beyond what chance gives.
    """
    spread = counts.agg(*(c for t in TARGETS for c in (
        (F.sum(t) / F.sum("n")).alias(t),
        (F.sum(F.col("n") * F.pow(F.col(t) / F.col("n"), 2)) / F.sum("n") - F.pow(F.sum(t) / F.sum("n"), 2)).alias(f"{t}_var"),
    )), (F.count("*") / F.sum("n")).alias("noise")).first()
    rates = {}
    for t in TARGETS:
        rate = min(max(spread[t] or 0.0, 1e-4), 1 - 1e-4)
        beyond = (spread[f"{t}_var"] or 0.0) - rate * (1 - rate) * (spread["noise"] or 0.0)
        strength = float(min(max(rate * (1 - rate) / max(beyond, 1e-9) - 1, 10), 1e5))
        rates[t] = (F.col(t) + strength * parent.get(t, F.lit(rate))) / (F.col("n") + strength)
    return rates


def judge_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Probabilities of being junk and toxic, and the verdict, for each row of ``docs``.

    ``docs`` needs ``doc_id``, ``text``, ``source`` (the site) and ``lang``
    (the section of it). Returns ``doc_id``, ``row_id`` (a hash of id and
    text), ``junk``, ``toxic`` and ``kept``: neither is likelier than not.

    NULL counts as an empty text; rows without site or section form one of
    their own. Repeated rows are judged alike, one by one. Other columns are
    ignored; empty tables give no rows, and without labels all depends on the
    priors, which keep every document.
    """
    model = fit_classifier(docs, labels, max_labelled)
    texts = docs.select(F.col("doc_id").cast("long"), row_id(docs).alias("row_id"), F.col("source").cast("string"),
                        F.col("lang").cast("string"), F.col("text").cast("string"))
    evidence = materialize(texts.mapInArrow(
        _scorer(model), "doc_id long, row_id long, source string, lang string, junk double, toxic double"), "evidence")
    per_text = evidence.select("source", "lang", *(_probability(F.col(t) + model.base[t]).alias(t) for t in TARGETS))
    sections = materialize(per_text.groupBy("source", "lang").agg(F.count("*").alias("n"), *(F.sum(t).alias(t) for t in TARGETS)), "sections")
    sites = sections.groupBy("source").agg(*(F.sum(c).alias(c) for c in ("n", *TARGETS)))
    site_rates = sites.select(F.col("source").alias("site"), *(r.alias(f"site_{t}") for t, r in _rates(sites, {}).items()))
    nested = sections.join(site_rates, sections["source"].eqNullSafe(site_rates["site"]))
    rates = _rates(sections, {t: F.col(f"site_{t}") for t in TARGETS})
    priors = materialize(nested.select(F.col("source").alias("site"), F.col("lang").alias("section"),
                                       *(F.log(r / (1 - r)).alias(f"prior_{t}") for t, r in rates.items())), "priors")
    found = evidence.join(priors, evidence["source"].eqNullSafe(priors["site"]) & evidence["lang"].eqNullSafe(priors["section"]))
    return (found.select("doc_id", "row_id", *(_probability(F.col(t) + F.col(f"prior_{t}")).alias(t) for t in TARGETS))
            .withColumn("kept", (F.col("junk") < 0.5) & (F.col("toxic") < 0.5)))


def row_id(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("string"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on the stored ``documents``, learned from the stored ``labels``."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).drop("row_id")


def drop_rejected(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without junk and toxic documents."""
    rejected = judge_quality(docs, read_table(spark, data_dir, "labels")).filter("not kept").select("row_id")
    return docs.join(rejected, row_id(docs) == rejected["row_id"], "left_anti")
