"""Model and grouping jobs over the rental listings, for which no exact output is fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sandgrid.jobs.rentals import cleaned_listings, scraped_listings
from sandgrid.plans import models, near_duplicates
from sandgrid.session import checkpointed


def rent_prediction_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the rent model on all cleaned listings and score every one of them."""
    clean = cleaned_listings(spark, source_dir).transform(checkpointed)
    return models.score_rents(models.train_rent_model(clean), clean)


def rent_category_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the rent-category classifier and label every cleaned listing."""
    clean = cleaned_listings(spark, source_dir).transform(checkpointed)
    return models.label_rent_category(models.train_rent_category(clean), clean)


def listing_location_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned listings with their geographic cluster and its centre."""
    clean = cleaned_listings(spark, source_dir).transform(checkpointed)
    return models.location_clusters(clean)


def near_duplicate_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of scraped advertisements that describe the same property."""
    return near_duplicates.near_duplicate_groups(scraped_listings(spark, source_dir))
