"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept, and is written to
the shared folder before the next one starts, so a lost executor never costs
more than the stage that runs.  A stage's folder is removed as soon as the next
one is written; the last one holds the result and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.bpe import encode_documents
from tallyframe.llm.decontaminate import covered, find_passages
from tallyframe.llm.exact_dedup import mark_copies, normalised
from tallyframe.llm.simhash import near_copies
from tallyframe.llm.text import free_name, read_table
from tallyframe.llm.toxicity import learn_toxicity, score_toxicity
from tallyframe.session import fresh_subdir, remove_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    scored = score_toxicity(docs, learn_toxicity(docs, read_table(spark, sf_dir, "labels")))
    return scored.where(F.col("toxicity") < 0.5).select(docs.columns)


def keep_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Documents whose id is in ``kept``; rows that share an id, or have none, stay if one of them does."""
    return docs.join(kept.select(F.col("doc_id").alias("kept_id")), F.expr("doc_id <=> kept_id"), "left_semi")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, also where a row was loaded more than once."""
    row = free_name(docs, "row_digest")
    named = docs.withColumn(row, F.sha2(F.concat(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(":"), normalised(F.col("text"))), 256))
    kept = mark_copies(named.select("doc_id", "text", row)).where("copy.kept").select(row)
    return named.dropDuplicates([row]).join(kept, row, "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    kept = near_copies(docs).where("doc_id <=> component")
    return keep_ids(docs, kept)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(covered(F.col("passages")) == 0).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left, and their number."""
    coded = encode_documents(docs.select("doc_id", "text"))
    return coded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents in ``sf_dir``."""
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        folder = fresh_subdir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        if before:
            remove_folder(spark, before)
        docs, before = spark.read.parquet(folder), folder
    return docs
