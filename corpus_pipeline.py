"""From raw documents to token ids: the order in which the corpus operators are applied.

Every stage takes the documents its predecessor kept and writes what it keeps.  A
run with a named folder goes on after the last stage that finished there.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import bpe, decontamination, personal_data, simhash, toxicity
from starling.operators.storage import read_stored
from starling.runtime import work_folder
from starling.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the clause grammar, fitted on their labels, does not find toxic."""
    grammar = toxicity.fit_grammar(docs, read_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, grammar)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    return bpe.encode(docs, tokens).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("byte-pair encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is written and read again.

    ``folder`` keeps the results, by default a fresh one below the shared work
    folder.  Its table ``finished`` lists the finished stages and where they wrote,
    and a later run with the same folder skips them.  What a stopped stage left
    behind is never read.
    """
    folder = folder or work_folder(spark, "corpus")
    finished = read_stored(spark, f"{folder}/finished")
    paths = {r.stage: r.path for r in finished.collect()} if finished is not None else {}  # one row a stage
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        if name not in paths:
            paths[name] = f"{folder}/{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(paths[name])
            spark.createDataFrame([(name, paths[name])], "stage string, path string").coalesce(1).write.mode("append").parquet(f"{folder}/finished")
        docs = spark.read.parquet(paths[name])
    return docs
