"""Poisson models of weekly cases: feature selection, fitting, forecasting and error analysis."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    row_number,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from quillcast.operators.collinearity import (
    correlations,
    drop_collinear,
    variance_inflation_factors,
)
from quillcast.operators.design import DesignMatrix
from quillcast.operators.imputation import impute_means
from quillcast.operators.joins import lookup_join
from quillcast.operators.metrics import mean_absolute_error
from quillcast.operators.poisson import (
    PoissonModels,
    fit_poisson,
    fit_poisson_by_group,
    summarize_poisson_by_group,
)
from quillcast.operators.weekly import (
    CANDIDATE_PREDICTORS,
    PREDICTORS,
    clean_weather,
    training_rows,
)
from quillcast.plans import query
from quillcast.plans.weather import read_panel
from quillcast.schemas import WEEK_KEY, WEEKLY_FEATURES, WEEKLY_LABELS
from quillcast.session import run_in_parallel, materialize, make_scratch_path
from quillcast.sources.csv_files import read_csv
from quillcast.sources.tables import read_table, write_table

# Fitting a per-city model requires a year's worth of rows with a positive case count.
MIN_POSITIVE_ROWS = 52


class CityFit(NamedTuple):
    """One city's model, its row count and in-sample MAE, and its imputed test rows with ``expected_cases``."""

    model: PoissonModels
    summary: DataFrame
    test_rows: DataFrame


def fit_city(
    labels: DataFrame,
    features: DataFrame,
    test_features: DataFrame,
    city: str,
    predictors: Sequence[str] = PREDICTORS,
) -> CityFit:
    """Fit one city's model with no minimum row count. Training and test rows are mean-imputed separately."""
    labels, features, test_features = (
        df.where(col("city") == city) for df in (labels, features, test_features)
    )
    train_df = _prepare_training_rows(labels, features, predictors)
    model = fit_poisson_by_group(
        DesignMatrix.of(train_df, predictors, ["city"]), "total_cases"
    )
    summary = model.predict(train_df).groupBy("city").agg(_n_rows(), _mae())
    test_df = _impute_weather(test_features, predictors)
    return CityFit(model, summary, model.predict(test_df, "expected_cases"))


def fit_city_from_csv(
    spark: SparkSession,
    labels_csv: str,
    features_csv: str,
    test_features_csv: str,
    city: str,
    predictors: Sequence[str] = PREDICTORS,
) -> CityFit:
    """Run ``fit_city`` on CSV files with headers. Weather files need only the week key, start date and predictors.

    The city filter is applied during parsing, so only this city's rows and the malformed records are stored.
    """
    weather_schema = _weather_schema(predictors)
    city_filter = col("city") == city
    files = [
        (labels_csv, WEEKLY_LABELS),
        (features_csv, weather_schema),
        (test_features_csv, weather_schema),
    ]
    return fit_city(
        *run_in_parallel(
            spark, lambda file: read_csv(spark, *file, where=city_filter), files
        ),
        city,
        predictors,
    )


def forecast_from_csv(
    spark: SparkSession, coefficients_path: str, features_csv: str
) -> DataFrame:
    """Run ``weekly_forecasts`` on a weather file, using the table written by ``city_count_coefficients``."""
    models = PoissonModels.from_terms(
        spark.read.parquet(coefficients_path), PREDICTORS, ["city"]
    )
    return weekly_forecasts(
        models,
        clean_weather(read_csv(spark, features_csv, _weather_schema(PREDICTORS))),
    )


def _weather_schema(predictors: Sequence[str]) -> StructType:
    week_fields = [WEEKLY_FEATURES[name] for name in (*WEEK_KEY, "week_start_date")]
    measure_fields = [
        StructField(name, DoubleType())
        for name in predictors
        if name not in (*WEEK_KEY, "month")
    ]
    return StructType(week_fields + measure_fields)


def city_design(
    train_df: DataFrame, predictors: Sequence[str] = PREDICTORS
) -> DesignMatrix:
    """Build the design matrix for cities with at least ``MIN_POSITIVE_ROWS`` rows with a positive case count."""
    return _filter_eligible_cities(_all_cities_design(train_df, predictors))


def _all_cities_design(train_df: DataFrame, predictors: Sequence[str]) -> DesignMatrix:
    extra_aggs = [
        count_if(col("total_cases") > 0).alias("n_positive"),
        avg("total_cases").alias("mean_cases"),
    ]
    return DesignMatrix.of(train_df, predictors, ["city"], extra_aggs)


def _filter_eligible_cities(design: DesignMatrix) -> DesignMatrix:
    return design.having(col("n_positive") >= MIN_POSITIVE_ROWS)


def fit_cities(train_df: DataFrame) -> PoissonModels:
    """Fit a model on the default predictors for each city that meets ``MIN_POSITIVE_ROWS``."""
    return fit_poisson_by_group(city_design(train_df), "total_cases")


def read_training_rows(
    spark: SparkSession, data_dir: str, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Read and materialise the week key, case count and predictors of every training row."""
    return _prepare_training_rows(*read_panel(spark, data_dir), predictors)


def _prepare_training_rows(
    labels: DataFrame, features: DataFrame, predictors: Sequence[str]
) -> DataFrame:
    """Join labels to features and materialise the result for reuse in profiling, fitting and scoring."""
    return materialize(
        training_rows(labels, features).select(
            *dict.fromkeys([*WEEK_KEY, "total_cases", *predictors])
        )
    )


def _impute_weather(features: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Clean unlabelled weather data and impute missing values with its own per-city means."""
    return impute_means(
        clean_weather(features),
        [name for name in predictors if name not in WEEK_KEY],
        by=["city"],
    )


def _candidate_design(spark: SparkSession, data_dir: str) -> DesignMatrix:
    return city_design(
        read_training_rows(spark, data_dir, CANDIDATE_PREDICTORS), CANDIDATE_PREDICTORS
    )


def _fitted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = read_training_rows(spark, data_dir)
    return fit_cities(train_df).predict(train_df, how="inner")


def _n_rows() -> Column:
    return count("*").alias("n_rows")


def _mae(predicted: Column | None = None) -> Column:
    return mean_absolute_error(
        col("total_cases"), col("fitted") if predicted is None else predicted
    ).alias("mae")


@query
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the candidate predictors per city."""
    return correlations(_candidate_design(spark, data_dir))


@query
def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each candidate predictor and the intercept per city."""
    return variance_inflation_factors(_candidate_design(spark, data_dir))


@query
def prune_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which candidate predictors remain per city after dropping collinear ones until no VIF exceeds 10."""
    kept_flags = transform("drop_round", isnull).alias("kept")
    selection = arrays_zip(
        lit(list(CANDIDATE_PREDICTORS)).alias("feature"),
        kept_flags,
        "drop_round",
        "final_vif",
    )
    return drop_collinear(_candidate_design(spark, data_dir)).profile.select(
        "city", inline(selection)
    )


@query
def pruned_count_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's MAE using predictors selected by VIF instead of the default list."""
    train_df = read_training_rows(spark, data_dir, CANDIDATE_PREDICTORS)
    design = drop_collinear(city_design(train_df, CANDIDATE_PREDICTORS))
    fitted = fit_poisson_by_group(design, "total_cases").predict(train_df, how="inner")
    names = F.filter(
        lit(list(CANDIDATE_PREDICTORS)),
        lambda _, index: col("scales")[index].isNotNull(),
    )
    selection = design.profile.select(
        "city", "n_rows", array_join(sort_array(names), ",").alias("predictors")
    )
    return selection.join(fitted.groupBy("city").agg(_mae()), "city")


@query
def city_count_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's MAE with a baseline that predicts its mean. ``mae`` is null for cities without a model."""
    train_df = read_training_rows(spark, data_dir)
    design = _all_cities_design(train_df, PREDICTORS)
    fitted = fit_poisson_by_group(
        _filter_eligible_cities(design), "total_cases"
    ).predict(train_df)
    with_baseline = lookup_join(
        fitted, design.profile.select("city", "mean_cases"), ["city"]
    )
    return with_baseline.groupBy("city").agg(
        _n_rows(), _mae(col("mean_cases")).alias("baseline_mae"), _mae()
    )


@query
def city_count_coefficients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the per-city models and write their coefficients, with the means used for imputation at scoring time."""
    terms = fit_cities(read_training_rows(spark, data_dir)).terms()
    return write_table(terms, output or make_scratch_path(spark, "coefficients"))


@query
def count_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predictor significance and fit diagnostics for each city's model."""
    return summarize_poisson_by_group(
        city_design(read_training_rows(spark, data_dir)), "total_cases"
    )


@query
def pooled_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one pooled model across all cities and return its coefficients."""
    model = fit_poisson(read_training_rows(spark, data_dir), PREDICTORS, "total_cases")
    return model.terms().select("term", "coefficient")


def weekly_forecasts(
    models: PoissonModels, weather: DataFrame, how: str = "left"
) -> DataFrame:
    """Score cleaned weather data (batch or streaming) and return ``n_rows`` and mean ``expected_cases`` per week."""
    scored = models.predict(weather, how=how)
    return scored.groupBy(*WEEK_KEY).agg(
        _n_rows(), avg("fitted").alias("expected_cases")
    )


@query
def forecast_test_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast cases per test week. Imputation uses the city's test mean, falling back to its training mean."""
    imputed = _impute_weather(
        read_table(spark, data_dir, "weekly_test_features"), PREDICTORS
    )
    return weekly_forecasts(
        fit_cities(read_training_rows(spark, data_dir)), imputed, "inner"
    )


@query
def backtest_count_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each city on its last year, fitting the imputation means and the model on earlier years only."""
    df = read_training_rows(spark, data_dir)
    df = lookup_join(
        df, df.groupBy("city").agg(F.max("year").alias("test_year")), ["city"]
    )
    is_train = col("year") < col("test_year")
    fitted = fit_cities(df.where(is_train)).predict(df, how="inner")
    return fitted.groupBy("city", "test_year").agg(
        count_if(is_train).alias("n_train"),
        count_if(~is_train).alias("n_test"),
        _mae(when(is_train, col("fitted"))).alias("train_mae"),
        _mae(when(~is_train, col("fitted"))).alias("test_mae"),
    )


@query
def fitted_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual cases, fitted cases and absolute error per training week for cities with a model."""
    by_week = _fitted_rows(spark, data_dir).groupBy(*WEEK_KEY)
    means = by_week.agg(
        avg("total_cases").alias("actual"), avg("fitted").alias("fitted")
    )
    return means.withColumn("abs_error", F.abs(col("actual") - col("fitted")))


@query
def worst_fitted_weeks(
    spark: SparkSession, data_dir: str, per_city: int = 10
) -> DataFrame:
    """Return the ``per_city`` weeks with the largest absolute error in each city."""
    # Spark also applies the rank limit before the shuffle, so no task receives all of a city's rows.
    error_rank = row_number().over(
        Window.partitionBy("city").orderBy(desc("abs_error"), "year", "weekofyear")
    )
    return (
        fitted_weeks(spark, data_dir)
        .withColumn("place", error_rank)
        .where(col("place") <= per_city)
        .drop("place")
    )


@query
def monthly_fit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean actual cases, mean fitted cases and MAE per city and month to show seasonality and model error."""
    means = avg("total_cases").alias("mean_actual"), avg("fitted").alias("mean_fitted")
    return (
        _fitted_rows(spark, data_dir)
        .groupBy("city", "month")
        .agg(_n_rows(), *means, _mae())
    )
