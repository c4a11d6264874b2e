"""Lines of whole texts as Spark columns."""
from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def lines_of(text: Column) -> Column:
    """All lines of a text, split at newlines; one empty line for NULL or an empty text."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def key_hashes(key: Column) -> tuple[Column, Column]:
    """Two 64-bit hashes that together stand for the key, at any number of lines."""
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)
