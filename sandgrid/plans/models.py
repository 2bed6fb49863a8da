"""Models over cleaned rental listings, trained and applied with Spark ML.

* Rent prediction: a linear model of log yearly rent on bedrooms, bathrooms, log floor area and
  one-hot type, furnishing and district.
* Rent category: a multinomial logistic regression of the source's Low / Medium / High label on
  the same attributes plus log rent.
* Location clusters: k-means on coordinates, for map dashboards.

All three train with distributed optimisers; only the model coefficients (a few hundred numbers)
and the category dictionaries (one entry per type, furnishing or district) reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandgrid.operators.joins import broadcast_bounded

CATEGORY_FEATURES = ("Type", "Furnishing", "Location")
RENT_CATEGORIES = ("Low", "Medium", "High")


def with_features(listings: DataFrame) -> DataFrame:
    """Numeric model inputs: counts with missing flags and log floor area."""
    area = F.col("Area_in_sqft")
    return listings.withColumns(
        {
            "f_beds": F.coalesce(F.col("Beds").cast("double"), F.lit(0.0)),
            "f_beds_missing": F.col("Beds").isNull().cast("double"),
            "f_baths": F.coalesce(F.col("Baths").cast("double"), F.lit(0.0)),
            "f_log_area": F.when(area > 0, F.log1p(area)).otherwise(F.lit(0.0)),
            "f_area_missing": (area.isNull() | (area <= 0)).cast("double"),
            "f_log_rent": F.when(F.col("Rent") > 0, F.log1p("Rent")).otherwise(F.lit(0.0)),
        }
    )


def _encoders(prefix: str) -> list:
    indexed = [f"{prefix}_{c}_idx" for c in CATEGORY_FEATURES]
    onehot = [f"{prefix}_{c}_vec" for c in CATEGORY_FEATURES]
    return [
        StringIndexer(inputCols=list(CATEGORY_FEATURES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
    ], onehot


def rent_model_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Pipeline predicting ``log1p(Rent)`` as ``r_log_prediction``."""
    stages, onehot = _encoders("r")
    numeric = ["f_beds", "f_beds_missing", "f_baths", "f_log_area", "f_area_missing"]
    assembler = VectorAssembler(inputCols=numeric + onehot, outputCol="r_features")
    model = LinearRegression(
        featuresCol="r_features", labelCol="label", predictionCol="r_log_prediction", regParam=reg_param
    )
    return Pipeline(stages=[*stages, assembler, model])


def train_rent_model(clean: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the rent model on cleaned listings with a positive rent."""
    train = with_features(clean).where(F.col("Rent") > 0).withColumn("label", F.log1p("Rent"))
    return rent_model_pipeline(reg_param).fit(train)


def score_rents(model: PipelineModel, clean: DataFrame) -> DataFrame:
    """Listings with ``predicted_rent`` (USD per year)."""
    scored = model.transform(with_features(clean))
    return scored.select(
        "Address", "Type", "Furnishing", "Location", "Beds", "Baths", "Area_in_sqft", "Rent",
        F.expm1("r_log_prediction").alias("predicted_rent"),
    )


def rent_category_pipeline(reg_param: float = 0.001, max_iter: int = 30) -> Pipeline:
    """Pipeline predicting the index of the cleaned rent category as ``c_prediction``."""
    stages, onehot = _encoders("c")
    label = StringIndexer(inputCol="Rent_category", outputCol="label", handleInvalid="skip")
    numeric = ["f_beds", "f_beds_missing", "f_baths", "f_log_area", "f_area_missing", "f_log_rent"]
    assembler = VectorAssembler(inputCols=numeric + onehot, outputCol="c_features")
    model = LogisticRegression(
        featuresCol="c_features", labelCol="label", predictionCol="c_prediction",
        probabilityCol="c_probability", rawPredictionCol="c_raw", family="multinomial", regParam=reg_param,
        maxIter=max_iter,
    )
    return Pipeline(stages=[label, *stages, assembler, model])


def train_rent_category(clean: DataFrame, reg_param: float = 0.001) -> PipelineModel:
    """Fit the category classifier on listings whose category is one of the source's labels."""
    train = with_features(clean).where(F.col("Rent_category").isin(list(RENT_CATEGORIES)))
    return rent_category_pipeline(reg_param).fit(train)


def label_rent_category(model: PipelineModel, clean: DataFrame) -> DataFrame:
    """Listings with ``predicted_category`` and its probability."""
    labels = model.stages[0].labels
    # The first stage only numbers the labels for training; it would drop listings without one.
    scored = with_features(clean)
    for stage in model.stages[1:]:
        scored = stage.transform(scored)
    to_label = IndexToString(inputCol="c_prediction", outputCol="predicted_category", labels=labels)
    named = to_label.transform(scored)
    return named.select(
        "Address", "Type", "Furnishing", "Location", "Beds", "Baths", "Area_in_sqft", "Rent",
        "Rent_category",
        "predicted_category",
        F.array_max(vector_to_array("c_probability")).alias("probability"),
    )


def location_clusters(clean: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Each listing with its k-means cluster on (latitude, longitude) and the cluster centre."""
    located = clean.where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    assembler = VectorAssembler(inputCols=["Latitude", "Longitude"], outputCol="k_features")
    kmeans = KMeans(k=k, seed=seed, featuresCol="k_features", predictionCol="cluster_id")
    model = Pipeline(stages=[assembler, kmeans]).fit(located)
    centres = model.stages[-1].clusterCenters()
    spark = clean.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster_id int, centre_latitude double, centre_longitude double",
    )
    assigned = model.transform(located).select(
        "Address", "Location", "Latitude", "Longitude", "Rent", F.col("cluster_id").cast("int").alias("cluster_id")
    )
    return assigned.join(broadcast_bounded(centre_df, f"{k} cluster centres"), "cluster_id", "inner")
