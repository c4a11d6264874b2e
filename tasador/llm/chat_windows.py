"""Format conversations as training examples of bounded size.

Running sums of the turns' tokens cut a conversation into windows at turn
borders. A window starts with the conversation's system turn and the last turns
before its own, repeated for context. Only its own assistant turns count in the
loss, so that each is learnt once. All steps are Spark's own functions.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.sources.tables import materialize

MAX_TOKENS, HISTORY_TOKENS = 2048, 256
#: Marks around a turn and inside a role that has line breaks, and what the marks of a turn cost.
START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|newline|>"
MARK_TOKENS = 4
SYSTEM, LEARNT = "system", "assistant"
#: Turns of a conversation that are added up in one task.
BLOCK_TURNS = 1024


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a mark: a backslash more between each ``<`` and its ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def estimated_tokens(text: Column) -> Column:
    """Tokens of ``text``, one for every three bytes begun: more than tokenizers need for most languages."""
    return F.ceil(F.octet_length(text) / 3)


def _numbered_turns(turns: DataFrame, stretch: int) -> DataFrame:
    """Tokens of the conversation up to the start and the end of each turn, and the window it belongs to.

    A conversation of any length is added up block by block: first the totals
    of its blocks, then the turns in each block.
    """
    in_block = turns.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS)).withColumn("is_long", (F.col("tokens") > stretch).cast("long"))
    last_null = F.coalesce("block", F.lit(2**63 - 1)).alias("block")
    in_block = in_block.select("conv_id", last_null, "turn", "role", "text", "tokens", "is_long")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (in_block.groupBy("conv_id", "block").agg(F.sum("tokens").alias("tokens"), F.sum("is_long").alias("n_long"))
              .select("conv_id", "block", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("tokens", "n_long"))))
    so_far = (Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.col("tokens_before") + F.sum("tokens").over(so_far)
    n_long = F.col("n_long_before") + F.sum("is_long").over(so_far)
    return in_block.join(blocks, ["conv_id", "block"]).select(
        "conv_id", "role", "text", (end - F.col("tokens")).alias("start"), end.alias("end"),
        # Turns that end in one stretch of tokens go together, but a turn longer than that goes alone.
        F.struct(F.floor((end - 1) / stretch).alias("stretch"), (2 * n_long - F.col("is_long")).alias("part")).alias("window"))


def _repeated_turns(turns: DataFrame, max_tokens: int, history_tokens: int, stretch: int) -> DataFrame:
    """The system turn and the latest turns before each window but a conversation's first."""
    system = (turns.filter(F.col("role") == SYSTEM).groupBy("conv_id")
              .agg(F.min_by(F.struct("start", "end", "role", "text"), "start").alias("system")))
    windows = (turns.groupBy("conv_id", "window").agg(F.min("start").alias("first"), F.max("end").alias("last")).filter("first > 0")
               .join(system, "conv_id", "left").withColumn("system", F.when(F.col("system.end") <= F.col("first"), F.col("system"))))
    used = F.col("last") - F.col("first") + F.coalesce(F.col("system.end") - F.col("system.start"), F.lit(0))
    room = F.greatest(F.lit(0), F.least(F.lit(history_tokens), max_tokens - used))
    # The repeated turns end at most one stretch before the window.
    near = F.explode(F.array(*(F.floor(F.col("first") / stretch) - back for back in (0, 1))))
    windows_near = windows.select("conv_id", "window", "first", room.alias("room"), F.col("system.start").alias("system_start"), near.alias("near"))
    history = (turns.drop("window").withColumn("near", F.floor(F.col("end") / stretch)).join(windows_near, ["conv_id", "near"])
               .filter("end <= first AND start >= first - room AND NOT start <=> system_start")
               .select("conv_id", "window", F.lit(1).alias("kind"), "start", "role", "text"))
    return history.unionByName(windows.filter("system IS NOT NULL").select(
        "conv_id", "window", F.lit(0).alias("kind"), "system.start", "system.role", "system.text"))


def format_windows(conversations: DataFrame, max_tokens: int = MAX_TOKENS, history_tokens: int = HISTORY_TOKENS,
                   tokens: Column | None = None) -> DataFrame:
    """Training examples from ``conversations(conv_id, turn, role, text)``.

    One row for each window: ``conv_id``, ``position`` (tokens of the
    conversation before the window's own turns), ``text``, ``n_repeated`` (turns
    at its start that are repeated) and ``loss``: where the learnt texts lie in
    ``text``, as (start, length) in characters. Marks inside texts are escaped,
    see :func:`escape`. ``tokens`` counts those of a row, by default
    :func:`estimated_tokens` of its text.

    A window takes more than ``max_tokens`` only where a single turn has over a
    quarter of them, or the system turn over half. The system turn is the first
    one of role ``system``. At most ``history_tokens`` (up to a quarter of
    ``max_tokens``) are repeated besides it.

    NULL roles and texts are empty. Rows of the same turn follow each other by
    role and text, those without a turn come last, repeated rows stay. Rows
    without ``conv_id`` belong to no conversation and are left out. Other
    columns are ignored; an empty table gives no rows.
    """
    stretch = max_tokens // 4
    if not 0 <= history_tokens <= stretch:
        raise ValueError("history_tokens must be at most a quarter of max_tokens")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    n_tokens = F.coalesce(estimated_tokens(text) if tokens is None else tokens, F.lit(0)).cast("long") + MARK_TOKENS
    turns = materialize(_numbered_turns(conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text.alias("text"), n_tokens.alias("tokens")), stretch), "turns")

    own = turns.select("conv_id", "window", F.lit(2).alias("kind"), "start", "role", "text")
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
    pieces = own.unionByName(_repeated_turns(turns, max_tokens, history_tokens, stretch)).select(
        "conv_id", "window", "kind", "start", head.alias("head"), escape(F.col("text")).alias("body"),
        ((F.col("kind") == 2) & (F.col("role") == LEARNT)).alias("learnt"))
    in_order = F.array_sort(F.collect_list(F.struct("kind", "start", "head", "body", "learnt")))
    tail = f"{END}\n"
    spans = F.expr(f"""
        aggregate(turns, named_struct('at', 0L, 'spans', CAST(array() AS array<struct<start: bigint, length: bigint>>)),
            (done, t) -> named_struct(
                'at', done.at + length(t.head) + length(t.body) + {len(tail)},
                'spans', IF(t.learnt, array_append(done.spans, named_struct(
                    'start', done.at + length(t.head), 'length', CAST(length(t.body) AS bigint))), done.spans)),
            done -> done.spans)""")
    return (pieces.groupBy("conv_id", "window")
            .agg(in_order.alias("turns"), F.min(F.when(F.col("kind") == 2, F.col("start"))).alias("position"),
                 F.count_if(F.col("kind") < 2).cast("int").alias("n_repeated"))
            .select("conv_id", "position",
                    F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(tail))), "").alias("text"),
                    "n_repeated", spans.alias("loss")))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: ``conv_id``, ``position``, the window's own ``turns`` (role, text) and the ``learnt`` texts."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - len(END) - 2)
        return F.struct(unescape(F.replace(role, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    pieces = F.split("text", START.replace("|", r"\|"))
    own = F.slice(pieces, F.col("n_repeated") + 2, F.size(pieces))
    return windows.select(
        "conv_id", "position", F.transform(own, turn).alias("turns"),
        F.transform("loss", lambda span: unescape(F.substring(F.col("text"), (span["start"] + 1).cast("int"), span["length"].cast("int"))))
        .alias("learnt"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation hold, read back from them.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text, a line
    break after each), ``loss_chars``, ``loss_sha256`` (of the learnt texts) and
    ``formatted_chars``. A digest needs all texts of one conversation in one place.
    """
    windows = materialize(format_windows(conversations), "windows")
    read = read_windows(windows).select(
        "conv_id", "position", F.size("turns").alias("n_turns"), F.array_join("learnt", "").alias("learnt"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"))
    joined = lambda name: F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("position", name))), lambda part: part[name]), "")
    sizes = windows.groupBy("conv_id").agg(F.sum(F.length("text")).alias("formatted_chars"))
    return read.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sha2(joined("turns"), 256).alias("turns_sha256"),
        F.sum(F.length("learnt")).alias("loss_chars"), F.sha2(joined("learnt"), 256).alias("loss_sha256")).join(sizes, "conv_id")
