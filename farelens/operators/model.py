"""Price model: learn offer prices from the stored history, score fresh offers.

Gradient-boosted trees from Spark ML, trained on every priced history row
with absolute loss.  Features are the route (distance, layover airport, trip
class), carriers, fare and baggage labels, lead time, schedule and flight
calendar; the id and the stale price category are never used.

Fresh offers are collected after the history, so features that only name
where or when a search happened do not carry over: destination codes and
airports (a sixth of fresh offers go to destinations the history never saw,
and a tree routes an unseen code arbitrarily) and the search month and
weekday (fresh searches run in months the history does not have).  The route
enters through its distance instead, which every destination has.  Training
and scoring run as distributed Spark ML stages; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import calendar, text

CATEGORICAL = ["airlines", "flight_connection_company", "fare_class", "checked_baggage", "hand_baggage",
               "layover_airport", "departure_period", "day_of_week", "flight_type", "direct"]
NUMERIC = ["days_until_flight", "duration", "layover", "airborne", "departure_hour", "departure_minute",
           "distance", "flight_month"]
LABEL = "price"
PREDICTION = "predicted_price"


def model_inputs(offers: DataFrame) -> DataFrame:
    """Feature columns of curated offers, missing values made explicit."""
    dep = F.col("departure_time")
    cols = {
        "fare_class": text.canonical_fare_class("fare_class"),
        "direct": F.coalesce(F.col("is_direct").cast("string"), F.lit("unknown")),
        "layover": F.coalesce(F.col("layover_duration").cast("double"), F.lit(-1.0)),
        "airborne": F.coalesce(F.col("second_flight_duration").cast("double"), F.lit(-1.0)),
        "departure_hour": F.coalesce(calendar.departure_hour(dep).cast("double"), F.lit(-1.0)),
        "departure_minute": F.coalesce(F.regexp_extract(dep, ":([0-9]{2})$", 1).try_cast("double"), F.lit(-1.0)),
        "distance": F.coalesce(F.col("distance_km"), F.lit(-1.0)),
        "flight_month": F.coalesce(F.month("flight_date").cast("double"), F.lit(-1.0)),
        "days_until_flight": F.coalesce(F.col("days_until_flight").cast("double"), F.lit(-1.0)),
        "duration": F.coalesce(F.col("duration").cast("double"), F.lit(-1.0)),
    }
    out = offers.withColumns(cols)
    return out.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("missing")) for c in CATEGORICAL})


def index_levels(train: DataFrame) -> PipelineModel:
    """Indexers of the text features, fitted to all their levels."""
    return Pipeline(stages=[StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]).fit(train)


def price_pipeline(indexers: PipelineModel, max_iter: int = 60, max_depth: int = 6, seed: int = 7) -> Pipeline:
    # trees need a bin per level of a text feature, and one for levels that only fresh offers have
    bins = max(len(indexer.labels) for indexer in indexers.stages) + 1
    assembler = VectorAssembler(inputCols=[f"{c}_ix" for c in CATEGORICAL] + NUMERIC, outputCol="features",
                                handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol=LABEL, predictionCol=PREDICTION, maxIter=max_iter,
                       maxDepth=max_depth, maxBins=max(256, bins), stepSize=0.1, subsamplingRate=0.8, seed=seed,
                       lossType="absolute")
    return Pipeline(stages=[*indexers.stages, assembler, gbt])


def train_price_model(history: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on history rows with a price."""
    train = model_inputs(history.where(F.col(LABEL).isNotNull()))
    return price_pipeline(index_levels(train), **params).fit(train)


def score_offers(model: PipelineModel, offers: DataFrame) -> DataFrame:
    """Predicted price of every offer with a price; the true price is not a feature."""
    scored = model.transform(model_inputs(offers.where(F.col(LABEL).isNotNull())))
    return scored.select("source_folder", "source_file", "offer_pos", F.col(PREDICTION).alias(PREDICTION))


def destination_mean_baseline(history: DataFrame, offers: DataFrame) -> DataFrame:
    """Each offer's destination mean training price; overall mean when unseen."""
    priced = history.where(F.col(LABEL).isNotNull())
    per_dest = priced.groupBy("destination").agg(F.avg(LABEL).alias("_dest_mean"))
    overall = priced.agg(F.avg(LABEL)).first()[0]
    scored = offers.where(F.col(LABEL).isNotNull()).join(per_dest, "destination", "left")
    return scored.select("source_folder", "source_file", "offer_pos", F.col(LABEL),
                         F.coalesce(F.col("_dest_mean"), F.lit(overall)).alias("baseline_price"))


def error_report(predictions: DataFrame, baseline: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of the baseline on the scored offers."""
    key = ["source_folder", "source_file", "offer_pos"]
    joined = predictions.join(baseline, key)
    return joined.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(F.abs(F.col(PREDICTION) - F.col(LABEL))).alias("model_mae"),
        F.avg(F.abs(F.col("baseline_price") - F.col(LABEL))).alias("baseline_mae"))
