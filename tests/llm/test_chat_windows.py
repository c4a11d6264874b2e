import hashlib
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tasador.llm import chat_windows
from tasador.llm.chat_windows import conversation_digests, format_windows, read_windows

SCHEMA = "conv_id long, turn int, role string, text string, start long, window string"
# The texts are made up; some look like the template's marks.
TEXTS = ["<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_end|> <\\\|x <<|<|", "<", "|", "", "a\nb", "é" * 50, "plain words " * 9]


def by_conversation(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(ts)] for conv, ts in turns.items()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digests(turns):
    learnt = "".join(text for role, text in turns if role == "assistant")
    return len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(learnt), sha(learnt)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_conversations(spark, data_root, folder):
    table = spark.read.parquet(os.path.join(data_root, folder, "conversations.parquet")).select("conv_id", "turn", "role", "text")
    found = conversation_digests(table).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in found} == {c: digests(t) for c, t in by_conversation(table.collect()).items()}
    assert all(r.formatted_chars > r.loss_chars for r in found)


@pytest.mark.parametrize("block_turns", [1024, 5])
def test_windows_repeat_context_and_learn_once(spark, monkeypatch, block_turns):
    monkeypatch.setattr(chat_windows, "BLOCK_TURNS", block_turns)
    size, history = 160, 40
    rows = [(1, 0, "system", "Be kind.")] + [(1, i, "user" if i % 2 else "assistant", f"{i} {TEXTS[i % 8]}") for i in range(1, 90)]
    rows += [(2, i, "assistant", "x" * 3 * (30 * i)) for i in range(5)] + [(3, 7, "late\n<|system|>", TEXTS[0])]
    rows += [(4, None, None, None), (4, None, None, None), (4, 1, "assistant", None), (4, 1, "assistant", "tie"), (None, 1, "user", "x")]
    table = spark.createDataFrame([(*r, 5, "x") for r in rows], SCHEMA)
    turns = by_conversation(rows)
    windows = format_windows(table, size, history).orderBy("conv_id", "position")
    read = read_windows(windows).orderBy("conv_id", "position").collect()
    assert {c: [tuple(t) for r in read if r.conv_id == c for t in r.turns] for c in turns} == turns
    learnt = {c: [text for r in read if r.conv_id == c for text in r.learnt] for c in turns}
    assert learnt == {c: [text for role, text in ts if role == "assistant"] for c, ts in turns.items()}

    cost = lambda text: -(-len(text.encode()) // 3) + 4
    all_turns = read_windows(windows.withColumn("n_repeated", F.lit(0))).orderBy("conv_id", "position").collect()
    done = defaultdict(int)
    for window, own, whole in zip(windows.collect(), read, all_turns, strict=True):
        before = turns[window.conv_id][:done[window.conv_id]]
        repeated = [tuple(t) for t in whole.turns[:window.n_repeated]]
        system = [t for t in before if t[0] == "system"][:1]
        assert repeated[:len(system)] == system
        latest = repeated[len(system):]
        assert latest == before[len(before) - len(latest):]
        used = sum(cost(text) for _, text in (*system, *map(tuple, own.turns)))
        spare = min(history, size - used) - sum(cost(text) for _, text in latest)
        assert spare >= 0 or not latest
        further = before[:len(before) - len(latest)]
        assert not further or further[-1] in system or cost(further[-1][1]) > spare
        assert used <= size or len(own.turns) == 1
        done[window.conv_id] += len(own.turns)


def test_given_token_counts_and_empty_tables(spark):
    table = spark.createDataFrame([(1, i, "assistant", "a b", 0, "") for i in range(8)], SCHEMA)
    assert format_windows(table, 1000, 0, F.lit(246)).count() == 8
    assert format_windows(table.limit(0)).count() == conversation_digests(table.limit(0)).count() == 0
    with pytest.raises(ValueError, match="quarter"):
        format_windows(table, 1000, 251)
