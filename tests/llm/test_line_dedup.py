import hashlib
import os
from pathlib import Path

import duckdb
import pytest
import tasador.llm
from tasador.llm.line_dedup import deduplicate_lines, drop_recurring_lines, line_dedup_digest

LONG = "a line that many documents hold"


def test_equals_its_sql_statement(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = sorted(map(tuple, line_dedup_digest(spark, folder).collect()))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    statement = Path(tasador.llm.__file__).with_name("line_dedup.sql").read_text()
    assert found == sorted(con.execute(statement).fetchall())
    assert sum(row[2] for row in found) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_a_walk_over_all_lines(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    texts = {r.doc_id: (r.text or "").split("\n") for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    holders = {}
    for doc, lines in texts.items():
        for line in set(map(key, lines)):
            if len(line) >= 20:
                holders.setdefault(line, set()).add(doc)
    last = {line: max(docs) for line, docs in holders.items() if len(docs) >= 3}
    expected = {}
    for doc, lines in texts.items():
        kept = [line for line in lines if last.get(key(line), doc) == doc]
        expected[doc] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    found = line_dedup_digest(spark, path).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in found} == expected


def test_keeps_only_the_largest_document_s_lines(spark):
    docs = spark.createDataFrame(
        [(1, f"{LONG}\nfirst\n\t{LONG.upper()} ", "x"), (2, f"{LONG}\r\nsecond", "y"), (3, f"third\n{LONG}\n{LONG}\n", "z"),
         (4, None, "z"), (5, "", None), (6, "short\nshort", "z"), (7, "short", "z"), (8, "short", "z"), (None, LONG, "q")],
        "doc_id long, text string, dropped string")
    kept = {r["row"].doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in deduplicate_lines(docs).collect()}
    assert kept == {1: ("first", 3, 2), 2: ("second", 2, 1), 3: (f"third\n{LONG}\n{LONG}\n", 4, 0), 4: ("", 1, 0),
                    5: ("", 1, 0), 6: ("short\nshort", 2, 0), 7: ("short", 1, 0), 8: ("short", 1, 0), None: ("", 1, 1)}
    left = drop_recurring_lines(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id: r.dropped for r in left.collect()}[2] == "y"


def test_repeated_rows_count_once_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([(1, LONG), (1, LONG), (1, LONG), (2, LONG)], "doc_id long, text string")
    assert {r.n_dropped for r in deduplicate_lines(docs).collect()} == {0}
    assert deduplicate_lines(docs.limit(0)).count() == 0


def test_no_python_runs_in_the_plan(spark, data_root):
    plan = line_dedup_digest(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


