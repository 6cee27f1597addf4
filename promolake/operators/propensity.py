"""How likely a claimed voucher is to be redeemed within two weeks, learned from past claims.

Every attribute of a claim is a short list of values, so claims are first
counted per combination of values; learning then reads these counts, however
many claims there are.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolake.functions.mobiles import local_mobile
from promolake.functions.times import as_datetime, ntz

WINDOW = timedelta(days=14)   # a redemption this long after the claim still counts
SCORED = timedelta(days=44)   # claims this recent are scored; 14 days of them have no answer yet
# How far, in log-odds, the values of an attribute are expected to lie apart. Values with few
# claims are drawn towards the average accordingly. Platforms may differ widely.
SPREAD = {"platform_value": 2.0, "campaign_value": 0.2, "weekday": 0.1, "daytime": 0.1, "history": 0.2}


def redeemed_in_time(vouchers: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Vouchers with ``redeemed`` 1 if a confirmed redemption came within two weeks of the claim, else 0."""
    first = (redemptions.where("final_status = 'redeemed' and redeemed_at is not null")
             .groupBy("claim_id").agg(F.min("redeemed_at").alias("__at")))
    in_time = F.col("__at") <= F.col("created_at") + F.lit(WINDOW)
    return vouchers.join(first, "claim_id", "left").withColumn("redeemed", F.when(in_time, 1).otherwise(0)).drop("__at")


def customer_history(vouchers: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Per customer and day with claims: claims and confirmed redemptions on all days before.

    One row for each day of a customer, so one with very many claims stays small.
    """
    people = vouchers.select("claim_id", local_mobile("customer_mobile").alias("mobile"), "created_at").where("mobile != ''")
    claims = people.select("mobile", F.to_date("created_at").alias("day"), F.lit(1).alias("claimed"), F.lit(0).alias("used"))
    uses = (redemptions.where("final_status = 'redeemed'").select("claim_id", "redeemed_at").join(people, "claim_id")
            .select("mobile", F.to_date("redeemed_at").alias("day"), F.lit(0).alias("claimed"), F.lit(1).alias("used")))
    days = claims.unionByName(uses).where("day is not null").groupBy("mobile", "day").agg(F.sum("claimed").alias("claimed"), F.sum("used").alias("used"))
    before = Window.partitionBy("mobile").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (days.select("mobile", "day", "claimed", F.sum("claimed").over(before).alias("claims_before"), F.sum("used").over(before).alias("uses_before"))
            .where("claimed > 0").drop("claimed"))


def _value(c: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), c), F.lit("none"))


def claim_attributes(vouchers: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Vouchers with the attributes in ``SPREAD``, all known at the moment of the claim."""
    history = customer_history(vouchers, redemptions)
    claims = vouchers.withColumn("mobile", local_mobile("customer_mobile")).withColumn("day", F.to_date("created_at"))
    known = (F.when(F.coalesce("claims_before", F.lit(0)) == 0, "new").when(F.col("uses_before") == 0, "never redeemed").otherwise("redeemed"))
    return (claims.join(history, ["mobile", "day"], "left")
            .withColumn("platform_value", _value("platform")).withColumn("campaign_value", _value("campaign_id"))
            .withColumn("weekday", F.coalesce(F.dayofweek("created_at").cast("string"), F.lit("none")))
            .withColumn("daytime", F.coalesce(F.floor(F.hour("created_at") / 6).cast("string"), F.lit("none")))
            .withColumn("history", known)
            .drop("mobile", "day", "claims_before", "uses_before"))


def learn(claims: DataFrame) -> PipelineModel:
    """A logistic model of ``redeemed`` on the attributes of past claims.

    One redeemed and one unredeemed claim without any known value are added,
    so that a table without claims, or with one outcome only, gives a model too.
    """
    names = list(SPREAD)
    nobody = claims.sparkSession.createDataFrame([(*["none"] * len(names), r, 1) for r in (0, 1)], [*names, "redeemed", "claims"])
    counts = claims.groupBy(*names, "redeemed").agg(F.count("*").alias("claims")).unionByName(nobody).persist()
    try:
        total = counts.agg(F.sum("claims")).first()[0]
        codes, flags = [n + "_code" for n in names], [n + "_flags" for n in names]
        encoder = Pipeline(stages=[
            StringIndexer(inputCols=names, outputCols=codes, handleInvalid="keep"),
            OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False),
            VectorAssembler(inputCols=flags, outputCol="flags")]).fit(counts)
        # The penalty is the same for all inputs; a flag counts more the wider its attribute may spread.
        spread = [SPREAD[n] for n, size in zip(names, encoder.stages[1].categorySizes) for _ in range(size)]
        scale = ElementwiseProduct(scalingVec=Vectors.dense(spread), inputCol="flags", outputCol="features")
        model = LogisticRegression(labelCol="redeemed", weightCol="claims", regParam=1 / total, standardization=False).fit(
            scale.transform(encoder.transform(counts)))
        return PipelineModel([*encoder.stages, scale, model])
    finally:
        counts.unpersist()


def score(model: PipelineModel, claims: DataFrame) -> DataFrame:
    """Claims with ``score``, the estimated chance of a redemption in time; unknown values count as average."""
    return model.transform(claims).select(*claims.columns, vector_to_array("probability")[1].alias("score"))


def redemption_propensity(vouchers: DataFrame, redemptions: DataFrame, as_of, model_path: str) -> DataFrame:
    """Scores of recent claims (id, label, score) by a model learned from older ones and stored at ``model_path``.

    The model learns only from claims whose two weeks had passed before the
    first scored claim. ``label`` is NULL while a claim's two weeks still run.
    """
    now = as_datetime(as_of)
    claims = redeemed_in_time(claim_attributes(vouchers, redemptions), redemptions)
    learn(claims.where(F.col("created_at") < ntz(now - SCORED - WINDOW))).write().save(model_path)
    recent = score(PipelineModel.load(model_path), claims.where(F.col("created_at") >= ntz(now - SCORED)))
    return recent.select("id", F.when(F.col("created_at") <= ntz(now - WINDOW), F.col("redeemed")).alias("label"), "score")
