"""From raw documents to packed training sequences.

Each stage takes what the stage before kept, as a table with the columns of ``documents``, and
returns what it keeps; the last returns the packed pieces.  Every stage's result is written as
Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shredlake.llm import jobs
from shredlake.llm.decontamination import find_passages
from shredlake.llm.language_id import fit_languages, predict_languages
from shredlake.llm.similarity_join import similar_documents
from shredlake.llm.token_packing import pack_documents
from shredlake.llm.toxicity import fit_severity, predict_severity
from shredlake.workspace import freeze, new_folder

#: Least share of the evidence that the likeliest language must have.
CLEAR_LANGUAGE = 0.5


def other_columns_aside(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns as one struct, so that columns added by a model clash with none."""
    return docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("others"))


def columns_of(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` taken back from ``other_columns_aside``."""
    return [F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that more likely than not have no toxic language."""
    model = fit_severity(docs, jobs.toxic_labels(spark, sf_dir))
    return predict_severity(other_columns_aside(docs), model).where("toxic = 0").select(columns_of(docs))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents written clearly in one of the languages of the table."""
    model = fit_languages(docs, docs.select("doc_id", F.col("lang").alias("label")))
    found = predict_languages(other_columns_aside(docs), model)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= CLEAR_LANGUAGE)).select(columns_of(docs))


def with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row_key``, as a doc_id can be null or given twice, and other columns aside.

    The keys are written with the rows, so they stay the same each time the rows are read.
    """
    folder = new_folder(spark, "row-keys")
    other_columns_aside(docs).withColumn("row_key", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep, of each group linked by 80 % of equal five-word shingles, one row with the smallest doc_id."""
    keyed = with_row_key(spark, docs)
    groups = similar_documents(keyed, id_col="row_key", shingle_words=5, percent=80).select("row_key", "component_id")
    several = groups.where("component_id <> row_key").select("component_id").distinct()
    linked = freeze(groups.join(several, "component_id").join(keyed.select("row_key", "others.doc_id"), "row_key"))
    first = linked.groupBy("component_id").agg(F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("row_key"))
    dropped = linked.join(first, "row_key", "left_anti").select("row_key")
    return keyed.join(dropped, "row_key", "left_anti").select(columns_of(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without a benchmark passage."""
    keyed = with_row_key(spark, docs)
    found = find_passages(keyed, jobs.table(spark, sf_dir, "benchmark"), id_col="row_key")
    return keyed.join(found.select("row_key").distinct(), "row_key", "left_anti").select(columns_of(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2,048 tokens."""
    return pack_documents(docs, jobs.vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("similar documents", drop_similar),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = new_folder(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
