"""DuckDB reference queries for the output of the ``weather`` streams after all input is processed."""

from quillcast.plans.weather_sql import COUNTS_WITH_WEATHER, unpivot_measures

MATCHED_PAIRS = f"SELECT * FROM ({COUNTS_WITH_WEATHER}) WHERE station_id IS NOT NULL"

CITY_MEANS = f"""
    SELECT city, measure, count(value) AS n, count(*) - count(value) AS n_missing, avg(value) AS mean
    FROM ({unpivot_measures("weekly_features")})
    GROUP BY city, measure
"""
