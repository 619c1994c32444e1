"""Learning from observations with Spark ML: climate clusters of cities and a classifier
of the reported weather condition. Training and scoring are distributed Spark ML jobs."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.jsonpayload import field, is_string_type, parse_single_value, type_name
from meteospark.operators.landing import payload_fingerprint
from meteospark.operators.parsing import judge_payloads, spread_for_parsing
from meteospark.session import cut_lineage

PROFILE_MEASURES = ["mean_temp", "mean_humidity", "mean_clouds"]


def climate_profiles(monthly: DataFrame) -> DataFrame:
    """One row per city: its monthly means as a wide profile plus overall means. A month a
    city lacks takes the city's overall mean, so every city has a full profile."""
    overall = monthly.groupBy("city").agg(
        F.sum("observations").alias("observations"),
        *[F.avg(m).alias(m) for m in PROFILE_MEASURES],
    )
    keyed = monthly.withColumn("month_key", F.date_format("month", "yyyyMM"))
    wide = keyed.groupBy("city").pivot("month_key").agg(*[F.first(m).alias(m) for m in PROFILE_MEASURES])
    profile = wide.join(overall, "city")
    filled = []
    for c in wide.columns:
        if c == "city":
            continue
        base = next(m for m in PROFILE_MEASURES if c.endswith(m))
        filled.append(F.coalesce(F.col(c), F.col(base), F.lit(0.0)).alias(c))
    return profile.select("city", "observations", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in PROFILE_MEASURES], *filled)


def climate_clusters(monthly: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster cities by standardised monthly climate profiles with k-means."""
    profiles = climate_profiles(monthly)
    features = [c for c in profiles.columns if c not in ("city", "observations")]
    cities = profiles.count()
    if cities == 0:
        return profiles.select("city", F.lit(0).alias("cluster"), "observations", *PROFILE_MEASURES)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=max(1, min(k, cities)), seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        "city", F.col("cluster").cast("int").alias("cluster"), "observations", *PROFILE_MEASURES
    )


# Observations before this instant (2025-03-01 00:00 UTC) train the classifier.
TRAIN_BEFORE_EPOCH = 1740787200
CONDITION_FEATURES = ["temp", "humidity", "clouds"]


def labelled_observations(raw: DataFrame) -> DataFrame:
    """Valid observations with complete features and the reported condition (the first
    'weather' entry's 'main'), each distinct payload once."""
    rows = spread_for_parsing(raw.where(F.col("payload").isNotNull())).select("payload", payload_fingerprint().alias("fp"))
    judged = judge_payloads(rows).where(F.col("reason").isNull())
    label = field(parse_single_value("payload"), "$.weather[0].main")
    labelled = judged.select(
        "fp", F.col("name").alias("city"), "dt",
        F.col("main.temp").alias("temp"), F.col("main.humidity").cast("double").alias("humidity"),
        F.col("clouds.all").cast("double").alias("clouds"),
        F.when(is_string_type(type_name(label)), F.try_variant_get(label, "$", "string")).alias("label"),
    )
    complete = labelled.where(F.col("label").isNotNull() & F.col("temp").isNotNull()
                              & F.col("humidity").isNotNull() & F.col("clouds").isNotNull())
    return complete.dropDuplicates(["fp"]).drop("fp")


def condition_classifier(raw: DataFrame, seed: int = 11) -> DataFrame:
    """Train a random forest on observations before the cut-off and predict the condition
    of later ones; returns (city, dt, actual, predicted) for the later observations. Without
    observations to learn from there are no predictions, and the table is empty."""
    # Fitting reads its rows many times, so payloads are judged once and the narrow rows stored.
    data = cut_lineage(labelled_observations(raw), "labelled")
    train = data.where(F.col("dt") < TRAIN_BEFORE_EPOCH)
    test = data.where(F.col("dt") >= TRAIN_BEFORE_EPOCH)
    if train.isEmpty():
        return test.where(F.lit(False)).select("city", "dt", F.col("label").alias("actual"), F.col("label").alias("predicted"))
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep").fit(train)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CONDITION_FEATURES, outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label_index", numTrees=40, maxDepth=10, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
    ])
    model = pipeline.fit(indexer.transform(train))
    return model.transform(test).select("city", "dt", F.col("label").alias("actual"), "predicted")
