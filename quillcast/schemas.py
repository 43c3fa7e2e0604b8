"""Schema definitions for the input tables and files."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


WEEK_KEY = ("city", "year", "weekofyear")

# These string columns are never null, so an empty field in a file is read as an empty string.
STRING_KEY_COLUMNS = ("city", "qid")

MEASURES = (
    "ndvi_ne",
    "ndvi_nw",
    "ndvi_se",
    "ndvi_sw",
    "precipitation_amt_mm",
    "reanalysis_air_temp_k",
    "reanalysis_avg_temp_k",
    "reanalysis_dew_point_temp_k",
    "reanalysis_max_air_temp_k",
    "reanalysis_min_air_temp_k",
    "reanalysis_relative_humidity_percent",
    "reanalysis_specific_humidity_g_per_kg",
    "station_avg_temp_c",
    "station_max_temp_c",
    "station_min_temp_c",
    "station_precip_mm",
)

VECTOR_WIDTH = 300

WEEKLY_LABELS = _schema(
    city=StringType(),
    year=IntegerType(),
    weekofyear=IntegerType(),
    total_cases=IntegerType(),
)
WEEKLY_FEATURES = _schema(
    city=StringType(),
    year=IntegerType(),
    weekofyear=IntegerType(),
    week_start_date=StringType(),
    station_id=LongType(),
    **dict.fromkeys(MEASURES, DoubleType()),
)
QUESTIONS = _schema(qid=StringType(), question_text=StringType(), target=IntegerType())
TEST_QUESTIONS = _schema(qid=StringType(), question_text=StringType())
VECTOR_LINES = _schema(line_no=LongType(), line_text=StringType())
MODEL_WEIGHTS = _schema(
    step=LongType(),
    tensor=StringType(),
    dims=ArrayType(IntegerType()),
    weights=ArrayType(FloatType()),
)
STEP_SCORES = _schema(
    run_id=LongType(),
    split_name=StringType(),
    step=LongType(),
    qid=StringType(),
    target=IntegerType(),
    logit=DoubleType(),
    logged_at=TimestampType(),
)
CSV_FILES = _schema(
    file_id=LongType(), kind=StringType(), sent_at=TimestampType(), body=StringType()
)
STOP_WORDS = _schema(word=StringType())

TABLES = {
    "weekly_labels": WEEKLY_LABELS,
    "weekly_features": WEEKLY_FEATURES,
    "weekly_test_features": WEEKLY_FEATURES,
    "questions": QUESTIONS,
    "test_questions": TEST_QUESTIONS,
    "vector_lines": VECTOR_LINES,
    "model_weights": MODEL_WEIGHTS,
    "step_scores": STEP_SCORES,
    "csv_files": CSV_FILES,
    "stop_words": STOP_WORDS,
}
