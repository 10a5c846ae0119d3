"""Near-duplicate texts by MinHash with banding, verified by exact Jaccard similarity.

A text's words are its runs of non-space characters, lower-cased; its shingles are the runs
of three consecutive words (a text of fewer words has one shingle of all its words).  Each
text gets ``bands * rows`` MinHash values from Spark ML's ``MinHashLSH`` over its hashed
shingle set; texts agreeing on all values of one band become candidates, found by an
equi-join on (band, band hash).  Every candidate pair
is then checked with the exact Jaccard index of the shingle sets, so no pair below the
threshold is returned.  With 25 bands of 4 rows a pair of similarity 0.8 is missed with
probability about 2e-6.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, MinHashLSH
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FEATURES = 1 << 26


def shingle_hashes(text: Column, width: int = 3) -> Column:
    """Distinct 64-bit hashes of the text's ``width``-word shingles."""
    words = F.filter(F.split(F.lower(text), " +"), lambda w: w != "")
    n = F.size(words)
    starts = F.sequence(F.lit(0), F.greatest(n - width, F.lit(0)))
    shingles = F.transform(starts, lambda i: F.array_join(F.slice(words, i + 1, F.least(F.lit(width), n)), " "))
    return F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s)))


def near_duplicate_pairs(texts: DataFrame, id_col: str, text_col: str, threshold: float = 0.7, bands: int = 25, rows: int = 4) -> DataFrame:
    """Pairs (id_a < id_b) of texts whose shingle Jaccard similarity is at least ``threshold``."""
    sets = texts.select(F.col(id_col).alias("id"), shingle_hashes(F.col(text_col)).alias("sh"))
    tf = HashingTF(inputCol="_terms", outputCol="_vec", numFeatures=_FEATURES, binary=True)
    vectors = tf.transform(sets.withColumn("_terms", F.transform("sh", lambda h: h.cast("string"))))
    lsh = MinHashLSH(inputCol="_vec", outputCol="_mh", numHashTables=bands * rows, seed=17).fit(vectors)
    sig = lsh.transform(vectors).select("id", "sh", F.flatten(F.transform("_mh", lambda v: vector_to_array(v))).alias("mh"))
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.struct(b.alias("band"), F.xxhash64(F.slice("mh", b * rows + 1, rows)).alias("bucket")),
    )
    buckets = sig.select("id", F.inline(band_keys))
    a, b = buckets.alias("a"), buckets.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.id") < F.col("b.id")))
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
        .distinct()
    )
    left = sets.select(F.col("id").alias("id_a"), F.col("sh").alias("sa"))
    right = sets.select(F.col("id").alias("id_b"), F.col("sh").alias("sb"))
    scored = candidates.join(left, "id_a").join(right, "id_b").withColumn(
        "similarity", F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    )
    return scored.where(F.col("similarity") >= threshold).select("id_a", "id_b", "similarity")
