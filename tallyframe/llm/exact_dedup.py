"""Equal texts by their lists of content-defined chunks.

A long document is cut where its own content says so: at the first doubled
character after a least length, which every script has.  Chunks get short identifiers, and these are
verified: every distinct chunk is moved once and compared, so that no
identifier names two chunks.  Documents are then equal exactly if their ordered
lists of identifiers are, and only these lists are grouped and joined; the
texts themselves never move again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text import free_name, read_table

#: Least and greatest characters of a chunk; it ends at the first doubled character in between.
CHUNK = r"(?s).{1000,8000}?(.)\1|.{1,8000}"

#: Rows of one text meet their group in up to this many parts, so that no task reads all rows of a common text.
PARTS = 1024


def normalised(text: Column) -> Column:
    """White space runs become one space; null becomes an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def chunks(text: Column) -> Column:
    """The text in content-defined pieces, in order; an empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, salt: int) -> Column:
    """128 bits that stand for a chunk."""
    return F.struct(F.xxhash64(F.lit(2 * salt), chunk), F.xxhash64(F.lit(2 * salt + 1), chunk))


def verified_salt(texts: DataFrame, text: str) -> int:
    """A salt under which every identifier names a single chunk of the corpus."""
    pieces = texts.select(F.explode(chunks(F.col(text))).alias("chunk"))
    salt = 0
    while True:
        distinct = pieces.select(identifier(F.col("chunk"), salt).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return salt
        salt += 1


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``copy`` (struct of keep_id, group_size, kept): which row of equal texts stays.

    Texts are equal if they differ in white space only.  The smallest id stays.
    Null and empty texts are equal.  Rows that share text and smallest id are
    all marked as kept, as nothing tells them apart; a null id stays only in a
    group without any other.  If there is a column ``copy`` already, the new one
    gets a number at the end.
    """
    plain, recipe, part, out = (free_name(docs, stem) for stem in ("plain_text", "recipe", "part", "copy"))
    salt = verified_salt(docs.select(normalised(F.col(text)).alias(plain)), plain)
    listed = docs.withColumn(plain, normalised(F.col(text))).withColumn(
        recipe, F.transform(chunks(F.col(plain)), lambda c: identifier(c, salt))).withColumn(
        part, F.pmod(F.xxhash64(id_column), F.lit(PARTS)).cast("int")).drop(plain)
    groups = listed.groupBy(F.col(recipe).alias("same_recipe")).agg(
        F.min(id_column).alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.collect_set(part).alias("parts"))
    groups = groups.select("same_recipe", F.explode("parts").alias("same_part"), F.struct("keep_id", "group_size").alias("copy_group"))
    joined = listed.join(groups, (listed[recipe] == groups["same_recipe"]) & (listed[part] == groups["same_part"]))
    group = groups["copy_group"]
    return joined.select(
        *[listed[c] for c in docs.columns],
        F.struct(group["keep_id"].alias("keep_id"), group["group_size"].alias("group_size"),
                 listed[id_column].eqNullSafe(group["keep_id"]).alias("kept")).alias(out))


def copies(docs: DataFrame) -> DataFrame:
    """Per document: the row that stays for its text, the number of equal texts, and the text's digest."""
    marked = mark_copies(docs.select("doc_id", "text", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")))
    return marked.select("doc_id", "copy.keep_id", "copy.group_size", "copy.kept", "text_sha256")


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of equal texts."""
    return copies(read_table(spark, root, "documents"))
