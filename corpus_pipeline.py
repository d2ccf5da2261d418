"""From raw documents to packed training sequences.

Each stage reads what the one before kept and writes its own result, so a lost
executor or a failed run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.mixing import mixed_documents
from orderlake.llm.near_duplicates import duplicate_classes
from orderlake.llm.packing import packed_documents
from orderlake.llm.quality_rules import quality_verdicts
from orderlake.llm.store import read_table, stored
from orderlake.llm.surrogates import with_surrogates

ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, so that each is judged by its own text and dropped alone.

    Ids are the numbers where they tell rows apart, which makes runs repeatable. Where
    some are null or repeated, rows are counted and stored with their numbers.
    """
    ids = docs.groupBy("doc_id").count()
    if ids.where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def by_row(docs: DataFrame) -> DataFrame:
    """Numbered documents with the row number as their id."""
    return docs.withColumn("doc_id", F.col(ROW)).drop(ROW)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = numbered(docs)
    rejected = stored(quality_verdicts(by_row(rows)).where("not kept").select(F.col("doc_id").alias(ROW)), "rejected")
    return rows.join(rejected, ROW, "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the first one."""
    rows = numbered(docs)
    classes = stored(duplicate_classes(by_row(rows)), "duplicate-classes")
    dropped = stored(classes.where("doc_id != class_id").select(F.col("doc_id").alias(ROW)), "dropped")
    return rows.join(dropped, ROW, "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    new = with_surrogates(docs, key="orderlake").withColumn("n_chars", F.char_length("text").cast("long"))
    return new.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    rows = numbered(docs)
    copies = stored(mixed_documents(by_row(rows)).where("copies > 0").select(F.col("doc_id").alias(ROW), F.col("copies").alias("_copies")), "copies")
    taken = rows.join(copies, ROW).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return taken.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", replace_personal_data),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
