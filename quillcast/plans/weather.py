"""Queries that join, audit, impute and summarise the weekly tables before model fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quillcast.operators.imputation import impute_means
from quillcast.operators.statistics import approximate_quartiles, describe
from quillcast.operators.weekly import (
    PREDICTORS,
    join_weather,
    audit_join,
    clean_weather,
    training_rows,
)
from quillcast.plans import query
from quillcast.schemas import MEASURES, WEEK_KEY
from quillcast.session import materialize
from quillcast.sources.tables import read_table


def read_panel(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the weekly case counts and weather features for the training years."""
    return read_table(spark, data_dir, "weekly_labels"), read_table(
        spark, data_dir, "weekly_features"
    )


def _union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    train = train.withColumn("split_name", lit("train"))
    test = test.withColumn("split_name", lit("test"))
    return train.unionByName(test, allowMissingColumns=True)


@query
def join_labels_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the weekly case counts to their month and weather features."""
    return join_weather(*read_panel(spark, data_dir))


@query
def weekly_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched rows and fan-out per city when joining case counts to weather features."""
    return audit_join(*read_panel(spark, data_dir))


@query
def weekly_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training and test design matrix: an intercept plus predictors mean-imputed per city and split."""
    train = training_rows(*read_panel(spark, data_dir))
    test = clean_weather(read_table(spark, data_dir, "weekly_test_features"))
    passthrough_cols = ["split_name", "city", "weekofyear", "station_id", "total_cases"]
    combined = materialize(
        _union_splits(train, test).select(*passthrough_cols, *PREDICTORS)
    )
    imputed = impute_means(combined, PREDICTORS, by=["split_name", "city"])
    return imputed.select(*passthrough_cols, lit(1.0).alias("intercept"), *PREDICTORS)


@query
def impute_test_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing test weather values with per-city training means, avoiding leakage between test rows."""
    train = read_table(spark, data_dir, "weekly_features")
    test = read_table(spark, data_dir, "weekly_test_features")
    imputed = impute_means(
        test, MEASURES, by=["city"], fit_on=train, count_as="n_filled"
    )
    return imputed.select(*WEEK_KEY, "station_id", "n_filled", *MEASURES)


@query
def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each measure in the training and test splits."""
    train = read_table(spark, data_dir, "weekly_features")
    test = read_table(spark, data_dir, "weekly_test_features")
    return describe(_union_splits(train, test), MEASURES, by=["split_name"])


@query
def describe_vegetation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the north-east vegetation index (NDVI) per city."""
    return describe(
        read_table(spark, data_dir, "weekly_features"), ["ndvi_ne"], by=["city"]
    ).drop("measure")


@query
def approx_measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each measure per city, with a rank error of at most 1%."""
    return approximate_quartiles(
        read_table(spark, data_dir, "weekly_features"), MEASURES, by=["city"]
    )
