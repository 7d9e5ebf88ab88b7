"""Prepare a text corpus for training: filter, deduplicate, decontaminate, pack.

Each stage reads what the one before it kept, so a failed run can go on from
the last stage that was written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scrubline.llm.decontaminate import drop_leaking_documents
from scrubline.llm.jaccard_join import drop_near_duplicates
from scrubline.llm.packing import pack_corpus
from scrubline.llm.quality_classifier import keep_good_documents
from scrubline.llm.quality_rules import drop_rejected_documents
from scrubline.sources.tables import read_table
from scrubline.sources.workspace import new_run_folder

#: Name and function of every stage; a function takes the session, the documents and the folder of tables.
STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", drop_rejected_documents),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_leaking_documents),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the stored documents, each written as Parquet and read again."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
