"""DuckDB reference SQL for the ``deliveries`` queries."""

from quillcast.schemas import MEASURES

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _records_sql(kind: str, n_fields: int) -> str:
    """Build SQL that parses each CSV record into the list ``f`` and keeps those with exactly ``n_fields`` fields."""
    return rf"""
        SELECT file_id, sent_at,
               list_transform(
                   regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1),
                   lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
               ) AS f
        FROM (SELECT file_id, sent_at, unnest(regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
              FROM csv_files WHERE kind = '{kind}')
        WHERE len(f) = {n_fields}
    """


def _parse_integer_sql(position: int, data_type: str = "INT") -> str:
    return f"CASE WHEN regexp_full_match(f[{position}], '[+-]?[0-9]+') THEN TRY_CAST(f[{position}] AS {data_type}) END"


DELIVERED_QUESTIONS = f"""
    SELECT file_id, f[1] AS qid, nullif(f[2], '') AS question_text, TRY_CAST(f[3] AS INT) AS target
    FROM ({_records_sql("questions", 3)})
    WHERE f[1] <> '' AND f[3] IN ('0', '1')
"""

_MEASURE_FIELDS = ", ".join(
    f"TRY_CAST(nullif(f[{position}], 'NaN') AS DOUBLE) AS {name}"
    for position, name in enumerate(MEASURES, 6)
)

DELIVERED_WEATHER = f"""
    SELECT file_id, f[1] AS city, {_parse_integer_sql(2)} AS year, {_parse_integer_sql(3)} AS weekofyear,
           nullif(f[4], '') AS week_start_date, {_parse_integer_sql(5, "BIGINT")} AS station_id, {_MEASURE_FIELDS}
    FROM ({_records_sql("features", 21)})
    WHERE city <> '' AND year IS NOT NULL AND weekofyear IS NOT NULL AND station_id IS NOT NULL
      AND list_bool_and(list_transform(f[6:], lambda x:
          x IN ('', 'NaN') OR (regexp_full_match(x, '{_DECIMAL}') AND isfinite(TRY_CAST(x AS DOUBLE)) IS TRUE)))
"""

MERGED_LABELS = f"""
    SELECT city, year, weekofyear, total_cases, file_id
    FROM (SELECT f[1] AS city, {_parse_integer_sql(2)} AS year, {_parse_integer_sql(3)} AS weekofyear, {_parse_integer_sql(4)} AS total_cases,
                 file_id, sent_at
          FROM ({_records_sql("labels", 4)})
          WHERE city <> '' AND year IS NOT NULL AND weekofyear IS NOT NULL
          UNION ALL BY NAME
          SELECT * FROM weekly_labels)
    WHERE total_cases >= 0
    QUALIFY row_number() OVER (PARTITION BY city, year, weekofyear
                               ORDER BY sent_at DESC NULLS LAST, file_id DESC, total_cases DESC) = 1
"""

EXPORTED_QUESTIONS = (
    "SELECT qid, nullif(question_text, '') AS question_text, target FROM questions"
)
