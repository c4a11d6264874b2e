"""Match-ready text: NFKD, combining marks dropped, lowercased, spaces collapsed.

Spark has no Unicode normalisation function. Most listing text uses ASCII
and Latin letters whose fold is one character, so a JVM-side path handles
it: a character ``translate`` built from the Python rule itself (below), and a
whitespace collapse. Text with any other character goes to an
Arrow-batched pandas UDF that applies the full rule. Both give the same
result for the characters the fast path accepts; the table is derived by
applying the rule to each candidate character, never written by hand.
"""
from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_MARKS = {code: None for code in range(sys.maxunicode + 1) if unicodedata.combining(chr(code))}


def normalize_value(value: object) -> str:
    """Fold one value; NULL becomes ``""``."""
    return "" if value is None else " ".join(_fold_char(str(value)).split())


def _fold_char(text: str) -> str:
    """Decomposed lower-case characters, without the marks that ``_MARKS`` deletes."""
    return unicodedata.normalize("NFKD", text).translate(_MARKS).lower()


def _fast_table():
    """(allowed characters, translate source, translate target) of the fast path.

    A character is accepted when its lowercase form is one character and its
    fold is at most one character; whitespace folds to a space. Candidates
    are ASCII, Latin-1, Latin Extended-A/B and combining marks.
    """
    allowed, mapping, dropped = [], {}, []
    for code in [*range(0x80), 0x85, *range(0xA0, 0x250), *range(0x300, 0x370)]:
        ch = chr(code)
        low = ch.lower()
        if len(low) != 1:
            continue
        folded = " " if ch.isspace() else _fold_char(ch)
        if not ch.isspace() and (_fold_char(low) != folded or len(folded) > 1 or folded.isspace()):
            continue
        allowed.append(ch)
        if folded == "":
            dropped.append(ch)
        elif folded != ch:
            mapping[ch] = folded
    return "".join(allowed), "".join([*mapping, *dropped]), "".join(mapping.values())


def _char_class(chars: str) -> str:
    """Regex character class of ASCII plus ``chars``, as code-point ranges."""
    runs: list[list[int]] = []
    for code in sorted({0, *range(0x80), *map(ord, chars)}):
        if runs and code == runs[-1][1] + 1:
            runs[-1][1] = code
        else:
            runs.append([code, code])
    return "[" + "".join(f"\\x{{{a:04X}}}-\\x{{{b:04X}}}" for a, b in runs) + "]"


_ALLOWED, _SRC, _DST = _fast_table()
_FAST_ONLY = "^" + _char_class(_ALLOWED) + "*$"


@F.pandas_udf(StringType())
def _normalize_series(values: pd.Series) -> pd.Series:
    return values.map(normalize_value, na_action=None)


def fast_path(text: Column) -> Column:
    """Whether the JVM-side fold gives the exact result for ``text``."""
    return F.coalesce(text, F.lit("")).rlike(_FAST_ONLY)


def fast_normalize(text: Column) -> Column:
    """JVM-side fold; exact for text accepted by :func:`fast_path`."""
    return F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _SRC, _DST), " {2,}", " "))


def _joined(parts: tuple[Column, ...]) -> Column:
    if len(parts) == 1:
        return F.coalesce(parts[0], F.lit(""))
    return F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts])


def normalize_columns(df, columns: dict[str, tuple[str, ...]]):
    """Add several normalised columns, sending only rows that need it to Python.

    ``columns`` maps each new column to the source columns it joins. Rows
    whose sources all fit the fast path are folded on the JVM; the rest go
    through the pandas UDF. The two sets are unioned.
    """
    exprs = {name: _joined(tuple(F.col(c) for c in cols)) for name, cols in columns.items()}
    sources = sorted({c for cols in columns.values() for c in cols})
    all_fast = F.lit(True)
    for c in sources:
        all_fast = all_fast & fast_path(F.col(c))
    fast_cols = [fast_normalize(e).alias(n) for n, e in exprs.items()]
    flagged = df.withColumn("_fast", all_fast)
    fast = flagged.where(F.col("_fast")).select(*df.columns, *fast_cols)
    slow = flagged.where(~F.col("_fast")).select(
        *df.columns, *[_normalize_series(e).alias(n) for n, e in exprs.items()]
    )
    return fast.unionByName(slow)
