"""Every operator on empty tables, nulls, empty and long texts, repeated rows and extra columns."""

import os

import pytest
from pyspark.sql import functions as F

from starling.llm import bpe, decontamination, exact_copies, fill_in_middle, legacy_archive, main_text, nearest, periodic_runs, personal_data, sharding, simhash, token_blocks, toxicity

TEXTS = [(1, "One plain sentence."), (1, "One plain sentence."), (2, None), (3, ""), (None, "no id"), (4, "word " * 40_000), (5, "x" * 50_000), (6, " \n\t ")]


def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


def blocks(docs):
    path = f"{docs.sparkSession.sparkContext.getCheckpointDir()}/blocks-{id(docs)}"
    token_blocks.write_token_blocks(docs, os.path.join(os.environ["TOKENIZER_DIR"], token_blocks.TOKENIZER_FILE), path)
    return token_blocks.read_token_blocks(docs.sparkSession, path)


def passages(docs):
    return docs.sparkSession.createDataFrame([(1, None), (2, ""), (3, "short")], "item_id long, text string")


GRAMMAR = toxicity.Grammar({"idiot$": 1.0}, toxicity.PRIOR.tolist())
ONE_ROW_EACH = {
    "simhash": simhash.near_duplicates,
    "bpe": lambda docs: bpe.decode(bpe.encode(docs, ranks()), ranks()),
    "token_blocks": blocks,
    "sharding": sharding.assign_shards,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, GRAMMAR),
    "drop_toxic": lambda docs: toxicity.drop_toxic(docs, GRAMMAR),
    "drop_contaminated": lambda docs: decontamination.drop_contaminated(docs, passages(docs)),
    "redact": personal_data.redact,
    "fill_in_middle": fill_in_middle.fill_in_middle,
    "periodic_runs": periodic_runs.strongest_runs,
    "exact_copies": exact_copies.exact_copies,
    "main_text": lambda docs: main_text.extract_main_text(docs.select(F.col("doc_id").alias("page_id"), F.lit(None).alias("url"), F.col("text").alias("html"))),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_each_row_gives_a_row(spark, name):
    # The extra columns have names that the operators use themselves.
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").select("*", *[F.lit("x").alias(c) for c in ("ids", "row_id", "fingerprint", "component", "place", "spans", "kept_id", "runs", "digest", "copies", "draw0")])
    rows = ONE_ROW_EACH[name](docs).collect()
    key = "page_id" if name == "main_text" else "doc_id"
    assert sorted((r[key] is None, r[key] or 0) for r in rows) == sorted((i is None, i or 0) for i, _ in TEXTS)


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_empty_table(spark, name):
    assert ONE_ROW_EACH[name](spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_fit_without_labels(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    grammar = toxicity.fit_grammar(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert grammar.weights == toxicity.PRIOR.tolist()


def test_vectors_without_direction_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [2.0, 0.0]), (7, [1.0, 1.0]), (None, [1.0, 0.0]), (8, [1.0, 0.0, 0.0]), (6, [2.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id IN (1, 2, 8)"), k=5).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(1, 1, 6), (1, 2, 7)]
    assert nearest.nearest_neighbours(vectors.limit(0), vectors.limit(0)).collect() == []


def test_empty_archives(spark):
    assert legacy_archive.convert_arc(spark.createDataFrame([(None,), (b"",)], "content binary")).collect() == []
