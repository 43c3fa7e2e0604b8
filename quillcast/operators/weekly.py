"""Weekly panel data: case counts joined to weather, and the predictors derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from quillcast.functions.dates import month_of
from quillcast.operators.columns import (
    cast_to_finite_doubles,
    drop_columns,
    require_columns,
)
from quillcast.operators.joins import lookup_join
from quillcast.schemas import MEASURES, WEEK_KEY

CANDIDATE_PREDICTORS = ("year", "weekofyear", "month", *MEASURES)

# Candidates excluded from the standard model because their variance inflation factor is usually above 10.
COLLINEAR_PREDICTORS = (
    "weekofyear",
    "precipitation_amt_mm",
    "reanalysis_air_temp_k",
    "reanalysis_avg_temp_k",
    "reanalysis_dew_point_temp_k",
    "reanalysis_max_air_temp_k",
    "reanalysis_specific_humidity_g_per_kg",
    "station_avg_temp_c",
)

PREDICTORS = tuple(
    name for name in CANDIDATE_PREDICTORS if name not in COLLINEAR_PREDICTORS
)


def has_valid_count() -> Column:
    """Return a predicate that excludes null and negative case counts, which are unusable reporting errors."""
    return col("total_cases") >= 0


def clean_weather(features: DataFrame) -> DataFrame:
    """Replace the date with its ``month``, placed before the measures, and set non-finite measures to null."""
    require_columns(features.columns, [*WEEK_KEY, "week_start_date"], "the weather")
    measure_cols = [
        name for name, data_type in features.dtypes if data_type == "double"
    ]
    other_cols = [name for name in features.columns if name not in measure_cols]
    with_month = features.select(
        *other_cols, month_of(col("week_start_date")).alias("month"), *measure_cols
    )
    return cast_to_finite_doubles(
        drop_columns(with_month, ["week_start_date"]), measure_cols
    )


def join_weather(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Join case counts to all weather rows with the same week key. Unmatched counts are kept with null weather."""
    require_columns(labels.columns, [*WEEK_KEY, "total_cases"], "the case counts")
    weather = clean_weather(features)
    return lookup_join(weather, labels, WEEK_KEY, "right").select(
        *dict.fromkeys(labels.columns + weather.columns)
    )


def training_rows(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Return the training data for the count models: valid case counts joined to their weather."""
    return join_weather(labels.where(has_valid_count()), features)


def audit_join(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Report the weather join's unmatched rows, duplicate label keys and fan-out per city, using weekly row counts."""
    tagged_keys = labels.select(*WEEK_KEY, lit(True).alias("is_label")).unionByName(
        features.select(*WEEK_KEY, lit(False).alias("is_label"))
    )
    weekly_counts = tagged_keys.groupBy(*WEEK_KEY).agg(
        count_if("is_label").alias("labels"),
        count_if(~col("is_label")).alias("features"),
    )
    n_labels = col("labels")
    n_features = col("features")
    return weekly_counts.groupBy("city").agg(
        F.sum(n_labels).alias("label_rows"),
        F.sum(n_features).alias("feature_rows"),
        F.sum(when(n_features == 0, n_labels).otherwise(0)).alias("unmatched_labels"),
        F.sum(when(n_labels == 0, n_features).otherwise(0)).alias("unmatched_features"),
        count_if(n_labels > 1).alias("repeated_label_keys"),
        F.sum(n_labels * greatest(n_features, lit(1))).alias("joined_rows"),
    )
