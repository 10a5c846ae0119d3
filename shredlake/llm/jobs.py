"""The operations of this package applied to stored tables.

Each job takes the session and the folder that holds the tables as Parquet: ``documents``
(doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).  Tokenizer files are in the
folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredlake.llm.collocations import mine_collocations
from shredlake.llm.decontamination import find_passages
from shredlake.llm.language_id import fit_languages, predict_languages
from shredlake.llm.near_fingerprints import near_copies
from shredlake.llm.quality_ranking import fit_quality, score_quality
from shredlake.llm.samples import held_out
from shredlake.llm.similarity_join import similar_documents
from shredlake.llm.token_packing import pack_documents
from shredlake.llm.toxicity import fit_severity, predict_severity
from shredlake.llm.training_order import read_training_order, write_training_order
from shredlake.llm.vector_search import nearest_vectors
from shredlake.llm.web_archive import read_archives, write_archives
from shredlake.workspace import new_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and list what each page's record holds.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to (page_id of the
    response that holds a revisit's payload).  A page without an id has none here either.
    """
    archives = new_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), archives)
    page = lambda name: F.regexp_extract(name, r"(-?\d+)", 1).try_cast("long")
    records = read_archives(spark, archives, payloads=False).where("record_type <> 'gap'")
    refers_to = F.when(F.col("refers_to").isNotNull(), page("refers_to"))
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return pack_documents(table(spark, folder, "documents"), vocabulary_file())


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels of the rows that aren't held out."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(documents, fit_quality(documents, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the rows that aren't held out."""
    documents = table(spark, folder, "documents")
    labels = documents.where(~held_out("doc_id")).select("doc_id", F.col("lang").alias("label"))
    found = predict_languages(documents.select("doc_id", "text"), fit_languages(documents, labels))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def toxic_labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity, grade and verdict (toxic 0 or 1) of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return predict_severity(documents, fit_severity(documents, toxic_labels(spark, folder))).select("doc_id", "severity", "grade", "toxic")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token sequences in training order and list them from the shards.

    Columns: slot, shard, position (in bytes), n_ids, ids_crc32.
    """
    shards = new_folder(spark, "training-order")
    write_training_order(table(spark, folder, "documents"), shards, vocabulary_file(), key=20, shards=int(spark.conf.get("spark.sql.shuffle.partitions")))
    return read_training_order(spark, shards).drop("ids")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 % of equal four-word shingles."""
    return similar_documents(table(spark, folder, "documents"), shingle_words=4, percent=85)


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents, and groups of those that differ in at most 3 bits."""
    return near_copies(table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_collocations(table(spark, folder, "documents"))
