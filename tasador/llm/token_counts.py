"""Token counts that follow edits without encoding whole texts again.

A document's text is cut into leaves at places where a word ends before a space
or newline; the tokenizer's own split never crosses them, so each leaf can be
encoded alone. A segment tree keeps the characters and tokens under every node.
An edit encodes the leaves that it touches, and neighbours while a cut beside it
is no longer such a place, and then corrects the sums on their paths.
"""
from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Vocabulary, in the folder that the environment variable TOKENIZER_DIR names, and its split pattern.
RANK_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512
_CUT = re.compile(r"(?<=\S)(?=[ \n])")

TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITS = "array<struct<start: int, end: int, replacement: string>>"


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def load_counter(ranks: bytes) -> Callable[[str], int]:
    """A function that counts the tokens of a text, for a vocabulary in tiktoken's file format."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, special_tokens={},
                                 mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
    return lambda text: len(encoding.encode_ordinary(text))


class TokenTree:
    """Characters and tokens of a text's leaves, in heaps: node n has the children 2n and 2n + 1, the root is 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens, self.size = chars, tokens, len(chars) // 2

    @classmethod
    def build(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        cuts = [0]
        while (cut := _CUT.search(text, cuts[-1] + LEAF_CHARS)) is not None:
            cuts.append(cut.start())
        leaves = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]
        size = 1 << (len(leaves) - 1).bit_length()
        rest = [0] * (size - len(leaves))
        tree = cls([0] * size + [len(x) for x in leaves] + rest, [0] * size + [count(x) for x in leaves] + rest)
        for node in range(size - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def leaf_texts(self, text: str) -> list[str]:
        """The text of each leaf, for :meth:`replace`."""
        ends = list(accumulate(self.chars[self.size:]))
        return [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def replace(self, texts: list[str], start: int, end: int, new: str, count: Callable[[str], int]) -> int:
        """Put ``new`` in place of the characters from ``start`` to ``end`` of the leaves' texts; returns how many were encoded for it."""
        first, a = self._leaf_at(start)
        last, b = self._leaf_at(max(start, end - 1))
        region = texts[first - self.size][:start - a] + new + texts[last - self.size][end - b:]
        b += self.chars[last]

        def character(place: int) -> str:
            leaf, at = self._leaf_at(place)
            return texts[leaf - self.size][place - at] if 0 <= place < self.chars[1] else ""

        def is_cut(before: str, after: str) -> bool:
            return not before or not after or not before.isspace() and after in " \n"

        while True:
            if not is_cut(character(a - 1), region[:1] or character(b)):
                first, a = self._leaf_at(a - 1)
                region = texts[first - self.size] + region
            elif not is_cut(region[-1:] or character(a - 1), character(b)):
                last, _ = self._leaf_at(b)
                region += texts[last - self.size]
                b += self.chars[last]
            else:
                break
        for leaf in range(first, last + 1):
            self.chars[leaf] = self.tokens[leaf] = 0
            texts[leaf - self.size] = ""
        self.chars[first], self.tokens[first], texts[first - self.size] = len(region), count(region), region
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2
        return len(region)


def _as_struct(trees: Sequence[TokenTree]) -> pa.StructArray:
    lists = [pa.array([getattr(t, name) for t in trees], pa.list_(pa.int32())) for name in ("chars", "tokens")]
    return pa.StructArray.from_arrays(lists, ["chars", "tokens"])


def count_tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id``, ``text``, ``tree`` and ``n_tokens`` of each row of ``docs(doc_id, text)``.

    ``ranks`` is the path of the vocabulary on the driver. NULL counts as an
    empty text, which has no tokens. Repeated rows are kept; other columns are
    ignored; an empty table gives no rows.
    """
    vocabulary = _share(docs.sparkSession, ranks)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(vocabulary.value)
        for batch in batches:
            for part in _slices(batch):
                trees = [TokenTree.build(text.as_py(), count) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), _as_struct(trees), pa.array([t.tokens[1] for t in trees], pa.int64())],
                    ["doc_id", "text", "tree", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(build, f"doc_id long, text string, tree {TREE}, n_tokens long")


def recount_tokens(counted: DataFrame, ranks: str | None = None) -> DataFrame:
    """Apply ``edits`` to the rows of :func:`count_tokens`, which have the column added.

    ``edits`` is an array of (start, end, replacement) in characters of the
    text as it was; they must not overlap, and NULL means none. Returns
    ``doc_id``, the new ``text``, ``tree`` and ``n_tokens``, ``n_tokens_before``
    and ``n_encoded``, the characters encoded for the edits.
    """
    vocabulary = _share(counted.sparkSession, ranks)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(vocabulary.value)
        for batch in batches:
            for part in _slices(batch):
                texts, trees, before, encoded = [], [], [], []
                for text, stored, edits in zip(*(part.column(c).to_pylist() for c in ("text", "tree", "edits")), strict=True):
                    tree, work = TokenTree(stored["chars"], stored["tokens"]), 0
                    leaves = tree.leaf_texts(text) if edits else [text]
                    before.append(tree.tokens[1])
                    # The last edit comes first, so that the places of the others stay right.
                    for edit in sorted(edits or [], key=lambda e: (e["start"], e["end"]), reverse=True):
                        work += tree.replace(leaves, edit["start"], edit["end"], edit["replacement"] or "", count)
                    texts.append("".join(leaves))
                    trees.append(tree)
                    encoded.append(work)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(texts, pa.string()), _as_struct(trees),
                     *(pa.array(c, pa.int64()) for c in ([t.tokens[1] for t in trees], before, encoded))],
                    ["doc_id", "text", "tree", "n_tokens", "n_tokens_before", "n_encoded"])

    return counted.select("doc_id", "text", "tree", F.col("edits").cast(EDITS)).mapInArrow(
        update, f"doc_id long, text string, tree {TREE}, n_tokens long, n_tokens_before long, n_encoded long")


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _share(spark: SparkSession, ranks: str | None):
    with open(ranks or rank_file(), "rb") as file:
        return spark.sparkContext.broadcast(file.read())
