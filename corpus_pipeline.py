"""Turn raw documents into a training mix, stage by stage.

``run`` applies ``STAGES`` in order to the stored ``documents``. Each stage
takes the session, the documents that its predecessor kept and the folder of
the stored tables, and its result is written before the next one reads it, so a
lost executor repeats part of one stage at most.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasador.llm.decontamination import drop_contaminated
from tasador.llm.line_dedup import drop_recurring_lines
from tasador.llm.mixing import take_mix
from tasador.llm.near_dedup import drop_near_duplicates
from tasador.llm.quality import drop_rejected
from tasador.sources.tables import materialize, read_table

STAGES = [
    ("quality classifier", drop_rejected),
    ("line dedup", drop_recurring_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", take_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix made of the ``documents`` stored in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
