"""Learned fill-ins for values the load would otherwise drop.

Phone types are predicted from the dialling number's leading digits and the shape of the
phone's periods with a categorical vote learned by grouped counts; address types from the
words of the address with Spark ML's multinomial naive Bayes.  Both fall back to the most
frequent training label whenever that scores better on held-out rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shredlake.functions.text import cut, match_key
from shredlake.plans import customer_jobs as CJ
from shredlake.plans import documents as D


def _label_names(labelled: DataFrame, raw: str) -> DataFrame:
    """Comparison key -> binary-smallest spelling of each label."""
    return labelled.groupBy(F.col("_key")).agg(F.min(raw).alias("label"))


def _vote(train: DataFrame, feature: str) -> DataFrame:
    """Most frequent label per feature value (ties to the smaller label)."""
    counts = train.groupBy(feature, "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(feature).agg(F.max_by("label", F.struct("n", -F.hash("label"))).alias(f"vote_{feature}"))


def _accuracy(rows: DataFrame, predicted: Column) -> float:
    value = rows.agg(F.avg((predicted == F.col("label")).cast("double"))).first()[0]
    return float(value or 0.0)


def phone_features(docs: DataFrame) -> DataFrame:
    phones = D.phone_elements(docs).where(F.size("entries") > 0)
    number = F.regexp_replace(cut("dialling_number", D.DIALLING_WIDTH), r"[^0-9]", "")
    open_period = F.exists("entries", lambda e: e["obj"]["To"].isNull())
    return phones.select(
        "document_id",
        "phone_index",
        "type_of_phone",
        "dialling_number",
        match_key(cut("type_of_phone", D.PHONE_TYPE_WIDTH)).alias("_key"),
        F.substring(number, 1, 3).alias("prefix"),
        F.concat_ws(":", F.substring(number, 1, 2), F.least(F.size("entries"), F.lit(5)).cast("string"), open_period.cast("string")).alias("shape"),
    )


def _holdout(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and held-out rows: documents whose number is divisible by 5 are held out."""
    held = F.col("document_id") % 5 == 0
    return labelled.where(~held), labelled.where(held)


def predict_phone_types(docs: DataFrame) -> DataFrame:
    """Predicted type for each dated phone without a type but with a number."""
    rows = phone_features(docs)
    labelled = rows.where(F.col("type_of_phone").isNotNull())
    names = _label_names(labelled, "type_of_phone")
    labelled = labelled.join(names, "_key")
    train, test = _holdout(labelled)
    majority = train.groupBy("label").count().orderBy(F.col("count").desc(), F.col("label")).first()["label"]
    votes = {f: _vote(train, f) for f in ("shape", "prefix")}

    def scored(df: DataFrame) -> DataFrame:
        out = df
        for f, v in votes.items():
            out = out.join(v, f, "left")
        return out.withColumn("_pred", F.coalesce(F.col("vote_shape"), F.col("vote_prefix"), F.lit(majority)))

    use_model = _accuracy(scored(test), F.col("_pred")) >= _accuracy(test, F.lit(majority))
    targets = rows.where(F.col("type_of_phone").isNull() & F.col("dialling_number").isNotNull())
    predicted = F.col("_pred") if use_model else F.lit(majority)
    return scored(targets).select("document_id", "phone_index", predicted.alias("predicted_type"))


def address_rows(docs: DataFrame) -> DataFrame:
    """One row per address: document_id, address_index, type, county and full_address."""
    return D.address_elements(docs).select(
        "document_id", "address_index", "type", "county", cut("full_address", D.FULL_ADDRESS_WIDTH).alias("full_address")
    )


def address_type_model(docs: DataFrame) -> DataFrame:
    """Inferred type for addresses whose type is missing, blank or too long to be stored."""
    return infer_address_types(address_rows(docs))


def infer_address_types(addresses: DataFrame) -> DataFrame:
    """Fit on the addresses with a usable type and infer one for the rest.

    A type is usable when it isn't blank and fits the width of the stored column.  The words of the address and county feed a
    multinomial naive Bayes model; if the most frequent type scores at least as well on the
    held-out rows, that type is given instead.
    """
    fits = F.coalesce((F.rtrim("type") != "") & (F.length(F.rtrim("type")) <= D.ADDRESS_TYPE_WIDTH), F.lit(False))
    rows = addresses.withColumn("_key", match_key("type")).withColumn(
        "text", F.concat_ws(" ", F.regexp_replace("full_address", r"[0-9]+", " "), F.coalesce("county", F.lit("")))
    )
    usable, unusable = rows.where(fits), rows.where(~fits)
    labelled = usable.join(_label_names(usable, "type"), "_key")
    train, test = _holdout(labelled)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^A-Za-z]+"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 12),
            NaiveBayes(featuresCol="features", labelCol="y", predictionCol="yhat"),
        ]
    )
    model = pipeline.fit(train)
    back = IndexToString(inputCol="yhat", outputCol="inferred_type", labels=model.stages[0].labels)
    majority = train.groupBy("label").count().orderBy(F.col("count").desc(), F.col("label")).first()["label"]
    model_acc = _accuracy(back.transform(model.transform(test)), F.col("inferred_type"))
    use_model = model_acc >= _accuracy(test, F.lit(majority))
    if use_model:
        out = back.transform(model.transform(unusable.withColumn("label", F.lit(majority))))
    else:
        out = unusable.withColumn("inferred_type", F.lit(majority))
    return out.select("document_id", "address_index", "type", "full_address", "inferred_type")


def predict_phone_type(spark: SparkSession, folder: str) -> DataFrame:
    return predict_phone_types(CJ.accepted_of(spark, folder))


def infer_address_type(spark: SparkSession, folder: str) -> DataFrame:
    return address_type_model(CJ.parsed_of(spark, folder))
