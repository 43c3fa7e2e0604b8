"""DuckDB reference queries for the output of the ``questions`` streams after all input is processed."""

from quillcast.plans.evaluation_sql import ACCURACY, F1, LOSS, SCORES

HOURLY_METRICS = f"""
    SELECT run_id, split_name, date_trunc('hour', make_timestamp(epoch_us(logged_at))) AS hour_start, count(*) AS n,
           {LOSS} AS loss, {ACCURACY} AS accuracy, {F1} AS f1
    FROM {SCORES}
    GROUP BY run_id, split_name, hour_start
"""
