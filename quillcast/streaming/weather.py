"""Streaming updates of feature means, training pairs and forecasts from weather readings and case counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from quillcast.operators.joins import fits_broadcast, salted_join
from quillcast.operators.poisson import PoissonModels
from quillcast.operators.statistics import measure_means
from quillcast.operators.weekly import PREDICTORS, clean_weather
from quillcast.plans import query
from quillcast.plans.count_models import (
    fit_cities,
    read_training_rows,
    weekly_forecasts,
)
from quillcast.schemas import MEASURES, WEEK_KEY
from quillcast.session import make_scratch_path
from quillcast.sources import storage
from quillcast.sources.keyed_table import KeyedTable
from quillcast.sources.tables import stream_table, write_table
from quillcast.streaming.archive import archive_batch
from quillcast.streaming.sinks import append_batches, read_batches, upsert_into


def start_label_feature_join(
    labels: DataFrame, features: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Join the case count and weather streams by week, appending each match exactly once to ``<output>/rows``.

    Either side can be arbitrarily late, so all rows must be retained indefinitely. A stream-stream join would keep
    them in the state store, which is several times slower and cannot split a skewed week. They are archived as Parquet
    in ``<output>/arrived`` instead, and each micro-batch reads only its week range from the affected quarters.
    """
    weather = clean_weather(features)
    tagged_stream = labels.withColumn("side", lit("counts")).unionByName(
        weather.withColumn("side", lit("weather")), allowMissingColumns=True
    )

    def join_sides(
        counts_source: DataFrame,
        weather_source: DataFrame,
        join_fn: Callable[..., DataFrame],
    ) -> DataFrame:
        counts = counts_source.where("side = 'counts'").select(labels.columns)
        readings = weather_source.where("side = 'weather'").select(weather.columns)
        return join_fn(readings, counts, list(WEEK_KEY)).select(
            tagged_stream.drop("side").columns
        )

    def join_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        quarter = col("year").cast("long") * 4 + floor(pmod("weekofyear", lit(56)) / 14)
        new_rows, history = archive_batch(
            batch, batch_id, quarter, "weekofyear", f"{output}/arrived"
        )
        if batch_id == 0:
            return join_sides(new_rows, new_rows, salted_join)
        history = history.where(
            col("weekofyear").between(
                *new_rows.agg(F.min("weekofyear"), F.max("weekofyear")).first()
            )
        )
        all_rows = history.union(new_rows)
        new_rows, join_fn = (
            (broadcast(new_rows), DataFrame.join)
            if fits_broadcast(new_rows)
            else (new_rows, salted_join)
        )
        return join_sides(all_rows, new_rows, join_fn).unionByName(
            join_sides(new_rows, history, join_fn)
        )

    return append_batches(tagged_stream, join_batch, output, interval)


@query
def stream_label_feature_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join case counts to weather readings and append the matches to a table, regardless of arrival order."""
    output = output or make_scratch_path(spark, "training-pairs")
    labels = stream_table(spark, data_dir, "weekly_labels")
    features = stream_table(spark, data_dir, "weekly_features")
    start_label_feature_join(labels, features, output).awaitTermination()
    return read_batches(
        spark, output, labels.join(clean_weather(features), list(WEEK_KEY)).schema
    )


@query
def stream_feature_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the per-city means used for imputation from all available weather readings."""
    means = measure_means(
        stream_table(spark, data_dir, "weekly_features"), MEASURES, by=["city"]
    )
    table = KeyedTable(
        spark,
        output or make_scratch_path(spark, "weather-means"),
        means.schema,
        ("city", "measure"),
    )
    upsert_into(means, table).awaitTermination()
    return table.read()


@query
def stream_case_forecasts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the weekly forecasts from new readings. Cities without a model get a null forecast.

    Models are fitted on the first run and saved in ``output``, so no week averages predictions from different models.
    """
    output = output or make_scratch_path(spark, "forecasts")
    if not storage.exists(spark, f"{output}/progress"):
        write_table(
            fit_cities(read_training_rows(spark, data_dir)).table, f"{output}/models"
        )
    models = PoissonModels(
        spark.read.parquet(f"{output}/models"), PREDICTORS, ("city",)
    )
    forecasts = weekly_forecasts(
        models, clean_weather(stream_table(spark, data_dir, "weekly_test_features"))
    )
    table = KeyedTable(spark, output, forecasts.schema, WEEK_KEY, partition="year")
    upsert_into(forecasts, table).awaitTermination()
    return table.read()
