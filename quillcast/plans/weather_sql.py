"""DuckDB reference SQL for the ``weather`` queries."""

from quillcast.operators.weekly import PREDICTORS
from quillcast.schemas import MEASURES

_MEASURE_LIST = ", ".join(MEASURES)
_FINITE_MEASURES = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in MEASURES
)


def cleaned_weather(table: str) -> str:
    return f"""
        SELECT city, year, weekofyear, station_id,
               CASE WHEN regexp_full_match(split_part(week_start_date, '-', 2), '[0-9][0-9]?')
                    THEN split_part(week_start_date, '-', 2)::INT END AS month,
               {_FINITE_MEASURES}
        FROM {table}
    """


def unpivot_measures(table: str) -> str:
    return f"""
        SELECT city, measure, value
        FROM ({cleaned_weather(table)}) UNPIVOT INCLUDE NULLS (value FOR measure IN ({_MEASURE_LIST}))
    """


COUNTS_WITH_WEATHER = f"""
    SELECT city, year, weekofyear, total_cases, station_id, month, {_MEASURE_LIST}
    FROM weekly_labels LEFT JOIN ({cleaned_weather("weekly_features")}) USING (city, year, weekofyear)
"""

TRAINING_ROWS = f"SELECT * FROM ({COUNTS_WITH_WEATHER}) WHERE total_cases >= 0"

JOIN_AUDIT = """
    WITH counts AS (SELECT city, year, weekofyear, count(*) AS l FROM weekly_labels GROUP BY ALL),
         weather AS (SELECT city, year, weekofyear, count(*) AS f FROM weekly_features GROUP BY ALL)
    SELECT city,
           coalesce(sum(l), 0)::BIGINT AS label_rows,
           coalesce(sum(f), 0)::BIGINT AS feature_rows,
           coalesce(sum(l) FILTER (f IS NULL), 0)::BIGINT AS unmatched_labels,
           coalesce(sum(f) FILTER (l IS NULL), 0)::BIGINT AS unmatched_features,
           count(*) FILTER (l > 1) AS repeated_label_keys,
           coalesce(sum(l * coalesce(f, 1)), 0)::BIGINT AS joined_rows
    FROM counts FULL JOIN weather USING (city, year, weekofyear)
    GROUP BY city
"""

DESIGN_MATRIX = f"""
    SELECT split_name, city, weekofyear, station_id, total_cases, 1::DOUBLE AS intercept,
           {", ".join(f"coalesce({name}::DOUBLE, avg({name}) OVER own) AS {name}" for name in PREDICTORS)}
    FROM (SELECT 'train' AS split_name, * FROM ({TRAINING_ROWS})
          UNION ALL BY NAME
          SELECT 'test' AS split_name, * FROM ({cleaned_weather("weekly_test_features")}))
    WINDOW own AS (PARTITION BY split_name, city)
"""

TEST_WEATHER_IMPUTED_FROM_TRAINING = f"""
    SELECT city, year, weekofyear, station_id,
           {" + ".join(f"(test.{name} IS NULL AND means.{name} IS NOT NULL)::INT" for name in MEASURES)} AS n_filled,
           {", ".join(f"coalesce(test.{name}, means.{name}) AS {name}" for name in MEASURES)}
    FROM ({cleaned_weather("weekly_test_features")}) AS test
    LEFT JOIN (SELECT city, {", ".join(f"avg({name}) AS {name}" for name in MEASURES)}
               FROM ({cleaned_weather("weekly_features")}) GROUP BY city) AS means USING (city)
"""

_SUMMARY = """
    count(value) AS n, count(*) - count(value) AS n_missing, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
"""

MEASURE_SUMMARIES = f"""
    SELECT 'train' AS split_name, measure, {_SUMMARY} FROM ({unpivot_measures("weekly_features")}) GROUP BY measure
    UNION ALL
    SELECT 'test', measure, {_SUMMARY} FROM ({unpivot_measures("weekly_test_features")}) GROUP BY measure
"""

VEGETATION_SUMMARIES = f"""
    SELECT city, {_SUMMARY} FROM ({unpivot_measures("weekly_features")}) WHERE measure = 'ndvi_ne' GROUP BY city
"""
