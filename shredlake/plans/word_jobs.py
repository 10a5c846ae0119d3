"""Counting-word jobs over a data folder holding ``word_payloads``, ``region_payloads``,
``counting_words`` and ``pivot_labels``.  Each takes (spark, data_folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredlake.functions.text import match_key
from shredlake.plans import words as W
from shredlake.plans.store import read_tables, write_tables
from shredlake.sources.tables import read_table
from shredlake.workspace import new_folder


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def write_version(table: DataFrame, rejected: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Write a merged table as a new version next to its rejected payloads; read both back."""
    spark = table.sparkSession
    out = new_folder(spark, kind)
    table.write.parquet(f"{out}/table")
    rejected.write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/table"), spark.read.parquet(f"{out}/rejected")


def shred_flat_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return W.shred_flat(_t(spark, folder, "word_payloads")).drop("sent_at")


def flatten_region_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return W.flatten_nested(_t(spark, folder, "region_payloads")).drop("sent_at")


def upsert_flat_json(spark: SparkSession, folder: str) -> DataFrame:
    table, rejected = W.upsert_flat(_t(spark, folder, "counting_words"), _t(spark, folder, "word_payloads"))
    return write_version(table, rejected, "words-flat")[0]


def upsert_nested_json(spark: SparkSession, folder: str) -> DataFrame:
    table, rejected = W.upsert_nested(_t(spark, folder, "counting_words"), _t(spark, folder, "region_payloads"))
    return write_version(table, rejected, "words-nested")[0]


def insert_missing_words(spark: SparkSession, folder: str) -> DataFrame:
    table, rejected = W.upsert_flat(_t(spark, folder, "counting_words"), _t(spark, folder, "word_payloads"), insert_only=True)
    return write_version(table, rejected, "words-insert")[0]


def merge_word_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both feeds of payloads into the stored words in the order sent; returns the change log.

    The merged table, the log and the rejected payloads are written together.  Whoever keeps a
    copy of the stored words brings it up to date by applying the log.
    """
    table, log, rejected = W.merge_feeds(*(_t(spark, folder, name) for name in ("counting_words", "word_payloads", "region_payloads")))
    written = write_tables({"table": table, "log": log, "rejected": rejected}, new_folder(spark, "words-merged"))
    return read_tables(spark, written, ["log"])["log"].drop("sent_at")


def rejected_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every flat or nested payload that the ordered merges refuse, with the first reason that applies.

    The two kinds are merged separately, each into the stored words, so that senders can mend
    and resend what was refused.
    """
    stored = _t(spark, folder, "counting_words")
    refused = {
        "flat": W.upsert_flat(stored, _t(spark, folder, "word_payloads"))[1],
        "nested": W.upsert_nested(stored, _t(spark, folder, "region_payloads"))[1],
    }
    flat, nested = (rows.select(F.lit(kind).alias("payload_kind"), "payload_id", "reason").distinct() for kind, rows in refused.items())
    return flat.unionByName(nested)


def export_counting_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export each region as one JSON document; the documents are written as JSON lines."""
    exported = W.export_regions(_t(spark, folder, "counting_words"))
    out = new_folder(spark, "export")
    exported.write.parquet(out)
    result = spark.read.parquet(out)
    result.select("words_json").write.text(f"{out}-json")
    return result


def roundtrip_export_shred(spark: SparkSession, folder: str) -> DataFrame:
    return W.shred_export(W.export_regions(_t(spark, folder, "counting_words")))


def conflicting_source_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Payload numbers given at least two different words."""
    rows = W.shred_flat(_t(spark, folder, "word_payloads")).where(F.col("number").isNotNull() & F.col("word").isNotNull())
    spellings = rows.groupBy("payload_id", "number", match_key("word").alias("_wk")).agg(
        F.min("word").alias("word"), F.first("region").alias("region")
    )
    grouped = spellings.groupBy("payload_id", "number").agg(
        F.first("region").alias("region"), F.sort_array(F.collect_list("word")).alias("words")
    )
    return grouped.withColumn("word_count", F.size("words")).where(F.col("word_count") >= 2)


def changed_word_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Payload elements that would change a stored word (NULL on either side is no change)."""
    rows = W.shred_flat(_t(spark, folder, "word_payloads")).where(
        F.col("number").isNotNull() & F.col("word").isNotNull() & F.col("region").isNotNull()
    )
    stored = _t(spark, folder, "counting_words").select(
        "number", match_key("region").alias("_rk"), F.col("word").alias("stored_word")
    )
    joined = rows.withColumn("_rk", match_key("region")).join(stored, ["number", "_rk"])
    changed = joined.where(match_key("word") != match_key("stored_word"))
    return changed.select("payload_id", "number", F.col("word").alias("new_word"), "region", "stored_word").dropDuplicates(
        ["payload_id", "number", "new_word"]
    )


def region_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Region spellings equal ignoring case and trailing spaces, with row counts per source."""
    payload = _t(spark, folder, "word_payloads").where(F.col("region").isNotNull()).select(
        "region", F.lit(1).alias("p"), F.lit(0).alias("s")
    )
    stored = _t(spark, folder, "counting_words").where(F.col("region").isNotNull()).select(
        "region", F.lit(0).alias("p"), F.lit(1).alias("s")
    )
    per_spelling = payload.unionByName(stored).groupBy("region").agg(F.sum("p").alias("p"), F.sum("s").alias("s"))
    grouped = per_spelling.groupBy(match_key("region").alias("_k")).agg(
        F.min("region").alias("canonical"),
        F.sort_array(F.collect_list("region")).alias("variants"),
        F.sum("p").cast("long").alias("payload_rows"),
        F.sum("s").cast("long").alias("stored_rows"),
    )
    return grouped.where(F.size("variants") >= 2).drop("_k")


def distinct_shredded_words(spark: SparkSession, folder: str) -> DataFrame:
    rows = W.flatten_nested(_t(spark, folder, "region_payloads")).where(
        F.col("region").isNotNull() & F.col("number").isNotNull() & F.col("word").isNotNull()
    )
    return rows.groupBy("number", match_key("region").alias("_rk"), match_key("word").alias("_wk")).agg(
        F.min("region").alias("region"), F.min("word").alias("word"), F.count(F.lit(1)).alias("occurrences")
    ).select("region", "number", "word", "occurrences")


def group_max_word(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "counting_words").groupBy("number").agg(
        F.max("word").alias("max_word"), F.count(F.lit(1)).alias("regions")
    )


def payload_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload: whether it parses, its size, repeats, missing values and conflicts."""
    payloads = _t(spark, folder, "word_payloads")
    heads = W.flat_payload_frame(payloads).select(
        "payload_id", F.col("_arr").isNotNull().alias("parses"), F.coalesce(F.size("_arr"), F.lit(0)).alias("elements")
    )
    rows = W.shred_flat(payloads).withColumn("_wk", match_key("word"))
    per_number = rows.where(F.col("number").isNotNull() & F.col("word").isNotNull()).groupBy("payload_id", "number").agg(
        F.countDistinct("_wk").alias("_words")
    )
    conflicts = per_number.groupBy("payload_id").agg(F.sum((F.col("_words") >= 2).cast("int")).alias("conflicting_numbers"))
    stats = rows.groupBy("payload_id").agg(
        F.countDistinct(F.struct("number", "_wk")).alias("distinct_elements"),
        F.sum(F.col("number").isNull().cast("int")).alias("null_numbers"),
        F.sum(F.col("word").isNull().cast("int")).alias("null_words"),
    )
    out = heads.join(stats, "payload_id", "left").join(conflicts, "payload_id", "left")
    return out.select(
        "payload_id",
        "parses",
        F.col("elements").cast("int"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("distinct_elements", "null_numbers", "null_words", "conflicting_numbers")],
    )


def region_word_coverage(spark: SparkSession, folder: str) -> DataFrame:
    words = _t(spark, folder, "counting_words")
    in_range = F.col("number").between(1, 20)
    present = F.collect_set(F.when(in_range & (F.col("word") != ""), F.col("number")))
    grouped = words.groupBy("region").agg(
        present.alias("_present"),
        F.sum((~in_range).cast("long")).alias("other_numbers"),
        F.sum((F.col("word") == "").cast("long")).alias("empty_words"),
    )
    return grouped.select(
        "region",
        F.size("_present").cast("int").alias("numbers_present"),
        F.array_sort(F.array_except(F.sequence(F.lit(1), F.lit(20)), "_present")).alias("missing_numbers"),
        F.coalesce("other_numbers", F.lit(0)).cast("long").alias("other_numbers"),
        F.coalesce("empty_words", F.lit(0)).cast("long").alias("empty_words"),
    )


def words_shared_across_regions(spark: SparkSession, folder: str) -> DataFrame:
    words = _t(spark, folder, "counting_words").where(F.col("word") != "")
    grouped = words.groupBy("number", match_key("word").alias("_wk")).agg(
        F.min("word").alias("word"), F.countDistinct(match_key("region")).alias("regions")
    )
    return grouped.where(F.col("regions") >= 2).select("number", "word", "regions")


def approx_distinct_words_per_number(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words per number, one HyperLogLog++ pass (1% relative deviation)."""
    rows = W.shred_flat(_t(spark, folder, "word_payloads")).where(F.col("number").isNotNull() & F.col("word").isNotNull())
    return rows.groupBy("number").agg(F.approx_count_distinct(match_key("word"), rsd=0.01).cast("double").alias("words_estimate"))


def pivot_words_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Stored words pivoted to one row per number and one column per labelled region, by number."""
    labels = [r.label for r in _t(spark, folder, "pivot_labels").orderBy("ordinal").collect()]
    return W.pivot_words(_t(spark, folder, "counting_words"), labels).orderBy("number")


# Reference SQL (DuckDB dialect, input tables as views named after them) stating what the
# word-table reports return; tests compare the Spark jobs with them.

GROUP_MAX_WORD_SQL = """
SELECT number, max(word) AS max_word, count(*) AS regions
FROM counting_words
GROUP BY number
"""

REGION_WORD_COVERAGE_SQL = """
WITH present AS (
  SELECT DISTINCT region, number FROM counting_words WHERE number BETWEEN 1 AND 20 AND word <> ''
),
grid AS (
  SELECT r.region, n.number FROM (SELECT DISTINCT region FROM counting_words) r, range(1, 21) n(number)
),
missing AS (
  SELECT g.region, list(CAST(g.number AS INTEGER) ORDER BY g.number) AS missing_numbers
  FROM grid g ANTI JOIN present p ON g.region = p.region AND g.number = p.number
  GROUP BY g.region
),
counts AS (
  SELECT region,
         count(*) FILTER (WHERE number < 1 OR number > 20) AS other_numbers,
         count(*) FILTER (WHERE word = '') AS empty_words
  FROM counting_words GROUP BY region
)
SELECT c.region,
       CAST((SELECT count(*) FROM present p WHERE p.region = c.region) AS INTEGER) AS numbers_present,
       coalesce(m.missing_numbers, CAST([] AS INTEGER[])) AS missing_numbers,
       c.other_numbers, c.empty_words
FROM counts c LEFT JOIN missing m ON c.region = m.region
"""

WORDS_SHARED_ACROSS_REGIONS_SQL = """
WITH w AS (
  SELECT number, word, lower(rtrim(word, ' ')) AS wk, lower(rtrim(region, ' ')) AS rk
  FROM counting_words WHERE word <> ''
)
SELECT number, min(word) AS word, count(DISTINCT rk) AS regions
FROM w GROUP BY number, wk
HAVING count(DISTINCT rk) >= 2
"""

REGION_SPELLING_VARIANTS_SQL = """
WITH s AS (
  SELECT region FROM word_payloads WHERE region IS NOT NULL
  UNION ALL SELECT region FROM counting_words WHERE region IS NOT NULL
),
v AS (
  SELECT lower(rtrim(region, ' ')) AS rk, min(region) AS canonical, list_sort(list_distinct(list(region))) AS variants
  FROM s GROUP BY 1 HAVING count(DISTINCT region) >= 2
),
pr AS (SELECT lower(rtrim(region, ' ')) AS rk, count(*) AS n FROM word_payloads WHERE region IS NOT NULL GROUP BY 1),
sr AS (SELECT lower(rtrim(region, ' ')) AS rk, count(*) AS n FROM counting_words WHERE region IS NOT NULL GROUP BY 1)
SELECT v.canonical, v.variants, coalesce(pr.n, 0) AS payload_rows, coalesce(sr.n, 0) AS stored_rows
FROM v LEFT JOIN pr USING (rk) LEFT JOIN sr USING (rk)
"""

# One typed row per element of every flat payload whose body is a JSON array of objects.
SHRED_FLAT_PAYLOADS_SQL = """
WITH p AS (
  SELECT payload_id, region, json_extract(body, '$[*]') AS els
  FROM word_payloads
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
objects AS (
  SELECT * FROM p WHERE coalesce(list_bool_and(list_transform(els, lambda x: json_type(x) = 'OBJECT')), true)
),
e AS (
  SELECT payload_id, region, unnest(els) AS el, generate_subscripts(els, 1) - 1 AS element_index FROM objects
)
SELECT payload_id, CAST(element_index AS INTEGER) AS element_index, region,
       CASE WHEN json_type(el, '$.number') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(el, '$.number') AS INTEGER)
            WHEN json_type(el, '$.number') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.number'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(el, '$.number') AS INTEGER) END AS number,
       substr(json_extract_string(el, '$.word'), 1, 20) AS word
FROM e
"""

# One row per sequence element of every region object of every nested payload whose body is a
# JSON array of objects; a region object without a non-empty sequence array gives one row of NULLs.
FLATTEN_REGION_PAYLOADS_SQL = """
WITH p AS (
  SELECT payload_id, json_extract(body, '$[*]') AS docs
  FROM region_payloads
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
objects AS (
  SELECT * FROM p WHERE coalesce(list_bool_and(list_transform(docs, lambda x: json_type(x) = 'OBJECT')), true)
),
r AS (
  SELECT payload_id, unnest(docs) AS d, generate_subscripts(docs, 1) - 1 AS doc_index FROM objects
),
s AS (
  SELECT payload_id, doc_index, substr(json_extract_string(d, '$.region'), 1, 30) AS region,
         CASE WHEN json_type(d, '$.sequence') = 'ARRAY' AND json_array_length(d, '$.sequence') > 0
              THEN json_extract(d, '$.sequence[*]') END AS seq
  FROM r
),
e AS (
  SELECT payload_id, doc_index, region, unnest(seq) AS el, generate_subscripts(seq, 1) - 1 AS element_index
  FROM s WHERE seq IS NOT NULL
  UNION ALL
  SELECT payload_id, doc_index, region, CAST(NULL AS JSON) AS el, NULL AS element_index FROM s WHERE seq IS NULL
)
SELECT payload_id, CAST(doc_index AS INTEGER) AS doc_index, CAST(element_index AS INTEGER) AS element_index, region,
       CASE WHEN json_type(el, '$.number') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(el, '$.number') AS INTEGER)
            WHEN json_type(el, '$.number') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.number'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(el, '$.number') AS INTEGER) END AS number,
       substr(json_extract_string(el, '$.word'), 1, 30) AS word
FROM e
"""

# Flattened nested rows with region, number and word all set, one row per group of rows equal
# ignoring case and trailing spaces, with the binary-smallest spellings and the group's size.
DISTINCT_SHREDDED_WORDS_SQL = (
    "WITH f AS (" + FLATTEN_REGION_PAYLOADS_SQL + """)
SELECT min(region) AS region, number, min(word) AS word, count(*) AS occurrences
FROM f
WHERE region IS NOT NULL AND number IS NOT NULL AND word IS NOT NULL
GROUP BY lower(rtrim(region, ' ')), number, lower(rtrim(word, ' '))
"""
)

# Exporting the stored table and shredding the export gives the stored rows back exactly.
ROUNDTRIP_EXPORT_SHRED_SQL = """
SELECT region, number, word FROM counting_words
"""

# Per payload and number, the distinct words (smallest spelling per group of equal spellings)
# when there are at least two.
CONFLICTING_SOURCE_KEYS_SQL = "WITH f AS (" + SHRED_FLAT_PAYLOADS_SQL + """),
g AS (
  SELECT payload_id, number, min(region) AS region, min(word) AS word
  FROM f WHERE number IS NOT NULL AND word IS NOT NULL
  GROUP BY payload_id, number, lower(rtrim(word, ' '))
)
SELECT payload_id, number, min(region) AS region, list_sort(list(word)) AS words, CAST(count(*) AS INTEGER) AS word_count
FROM g GROUP BY payload_id, number HAVING count(*) >= 2
"""

# Shredded payload elements whose non-null word differs from the stored word of the same key.
CHANGED_WORD_ROWS_SQL = "WITH f AS (" + SHRED_FLAT_PAYLOADS_SQL + """),
e AS (
  SELECT DISTINCT payload_id, number, word AS new_word, region
  FROM f WHERE word IS NOT NULL AND number IS NOT NULL AND region IS NOT NULL
)
SELECT e.payload_id, e.number, e.new_word, e.region, c.word AS stored_word
FROM e JOIN counting_words c ON c.number = e.number AND lower(rtrim(c.region, ' ')) = lower(rtrim(e.region, ' '))
WHERE c.word IS NOT NULL AND lower(rtrim(c.word, ' ')) <> lower(rtrim(e.new_word, ' '))
"""

# One profile row per flat payload: parse result, size, repeats, missing values and conflicts.
PAYLOAD_QUALITY_REPORT_SQL = "WITH f AS (" + SHRED_FLAT_PAYLOADS_SQL + """),
per AS (
  SELECT payload_id, count(*) AS elements,
         count(DISTINCT {'n': number, 'w': lower(rtrim(word, ' '))}) AS distinct_elements,
         count(*) FILTER (WHERE number IS NULL) AS null_numbers,
         count(*) FILTER (WHERE word IS NULL) AS null_words
  FROM f GROUP BY payload_id
),
conf AS (
  SELECT payload_id, count(*) AS conflicting_numbers FROM (
    SELECT payload_id, number FROM f WHERE number IS NOT NULL AND word IS NOT NULL
    GROUP BY payload_id, number HAVING count(DISTINCT lower(rtrim(word, ' '))) >= 2
  ) GROUP BY payload_id
),
p AS (
  SELECT payload_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
              THEN coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
              ELSE false END AS parses
  FROM word_payloads
)
SELECT p.payload_id, p.parses,
       CAST(coalesce(per.elements, 0) AS INTEGER) AS elements,
       CAST(coalesce(per.distinct_elements, 0) AS INTEGER) AS distinct_elements,
       CAST(coalesce(per.null_numbers, 0) AS INTEGER) AS null_numbers,
       CAST(coalesce(per.null_words, 0) AS INTEGER) AS null_words,
       CAST(coalesce(conf.conflicting_numbers, 0) AS INTEGER) AS conflicting_numbers
FROM p LEFT JOIN per USING (payload_id) LEFT JOIN conf USING (payload_id)
"""
