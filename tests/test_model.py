"""The price model on made-up offers."""

from pyspark.sql import functions as F

from farelens import schema
from farelens.operators import model


def test_text_features_may_have_any_number_of_levels(spark):
    made = {"layover_airport": F.concat(F.lit("airport "), F.col("id") % 300), "price": F.col("id") % 300 + 50,
            "source_folder": F.lit("made up"), "source_file": F.col("id").cast("string"), "offer_pos": F.lit(0)}
    offers = spark.range(900).select(*[made.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in schema.CURATED_COLUMNS])
    fitted = model.train_price_model(offers, max_iter=2, max_depth=3)
    fresh = offers.withColumn("layover_airport", F.when(F.col("source_file") == "0", "new airport").otherwise(F.col("layover_airport")))
    assert model.score_offers(fitted, fresh).where("predicted_price is not null").count() == 900
