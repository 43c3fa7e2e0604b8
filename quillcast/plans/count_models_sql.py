"""DuckDB reference SQL for the ``count_models`` queries that need no iterative fit."""

from itertools import combinations

from quillcast.operators.weekly import CANDIDATE_PREDICTORS
from quillcast.plans.weather_sql import TRAINING_ROWS

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, avg({name}) OVER own) AS {name}" for name in CANDIDATE_PREDICTORS
)
_NON_CONSTANT_FLAGS = ", ".join(
    f"min({name}) OVER own < max({name}) OVER own AS {name}_varies"
    for name in CANDIDATE_PREDICTORS
)
_CORRELATION_PAIRS = ", ".join(
    f"{{feature_a: '{a}', feature_b: '{b}', correlation: corr({a}, {b}) FILTER ({a}_varies AND {b}_varies)}}"
    for a, b in combinations(sorted(CANDIDATE_PREDICTORS), 2)
)

CANDIDATE_CORRELATIONS = f"""
    WITH filled AS (
        SELECT city, {_IMPUTED_COLUMNS}, {_NON_CONSTANT_FLAGS}
        FROM ({TRAINING_ROWS})
        WINDOW own AS (PARTITION BY city)
        QUALIFY count(*) FILTER (total_cases > 0) OVER own >= 52
    )
    SELECT city, unnest([{_CORRELATION_PAIRS}], recursive := true) FROM filled GROUP BY city
"""
