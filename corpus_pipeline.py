"""From raw documents to training sequences: civil, good and distinct texts, packed.

Each stage takes (spark, docs, folder) and works on all rows that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotplan.llm.batches import documents, labels
from slotplan.llm.encoding import definition, tokenizer_file
from slotplan.llm.near_duplicates import drop_near_duplicates
from slotplan.llm.packing import pack_documents
from slotplan.llm.quality import keep_good, learn_quality
from slotplan.llm.toxicity import keep_civil, learn_toxicity
from slotplan.session import run_dir


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't resemble those labelled toxic."""
    return keep_civil(docs, learn_toxicity(docs, labels(spark, folder)))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and the trees learned from quality labels."""
    return keep_good(docs, learn_quality(docs, labels(spark, folder)))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, by shingles of five words."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document in sequences of 2048."""
    return pack_documents(docs, definition(tokenizer_file("byte_bpe_50k.json")), end_id=1)


STAGES = [("toxicity", toxicity), ("quality", quality), ("near_duplicates", near_duplicates), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``. Each result is written to the shared
    folder and read again, so a lost executor costs one stage at most."""
    target, docs = run_dir(spark, "corpus-pipeline"), documents(spark, folder)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
