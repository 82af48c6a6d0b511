"""Schemas for every layer and stored table."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for base in base_schemas for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Maps each silver column to its source array in the API response's `daily` object.
DAILY_LISTS = {
    "temperature_max": "temperature_2m_max",
    "temperature_min": "temperature_2m_min",
    "precipitation_sum": "precipitation_sum",
    "precipitation_probability_max": "precipitation_probability_max",
    "wind_speed_max": "wind_speed_10m_max",
    "wind_gusts_max": "wind_gusts_10m_max",
    "weather_code": "weather_code",
}
MEASURES = tuple(name for name in DAILY_LISTS if name != "weather_code")
SCORED_MEASURES = (
    "temperature_max",
    "precipitation_sum",
    "wind_speed_max",
    "wind_gusts_max",
)

# Row lineage columns. Spark rows are unordered, so loads order them by
# `run_id` with either `seq`, or `record_id` and `day_pos`.
LINEAGE = schema(seq=LONG, record_id=LONG, day_pos=INT, run_id=LONG)

CITY_LIST = schema(
    src_pos=LONG,
    city=STRING,
    lat=DOUBLE,
    lng=DOUBLE,
    country=STRING,
    iso2=STRING,
    admin_name=STRING,
    capital=STRING,
    population=LONG,
    population_proper=LONG,
)

REPLIES = schema(
    reply_id=LONG,
    lat=DOUBLE,
    lng=DOUBLE,
    received_at=TIME,
    elapsed_ms=INT,
    status=INT,
    body=STRING,
)

BRONZE = schema(
    record_id=LONG,
    run_id=LONG,
    city=STRING,
    lat=DOUBLE,
    lng=DOUBLE,
    admin_name=STRING,
    raw_response=STRING,
    extracted_at=STRING,
)

# The `longtitude` misspelling is kept for compatibility with existing silver files.
SILVER = schema(
    city=STRING,
    latitude=DOUBLE,
    longtitude=DOUBLE,
    date=DATE,
    **dict.fromkeys(MEASURES, DOUBLE),
    weather_code=INT,
    extracted_at=TIME,
)
SILVER_RUNS = schema(schema(seq=LONG, run_id=LONG), SILVER)

GOLD = schema(
    city=STRING,
    lat=DOUBLE,
    lng=DOUBLE,
    date=DATE,
    **dict.fromkeys(MEASURES, DOUBLE),
    weather_code=INT,
    extracted_at=TIME,
    temp_category=STRING,
    precip_category=STRING,
    wind_category=STRING,
    risk_score=DOUBLE,
    risk_level=STRING,
)

MAX_CITY_NAME_LENGTH = 100

CITIES = schema(
    city_id=LONG, city_name=STRING, lat=DecimalType(9, 6), lng=DecimalType(9, 6)
)

FACTS = schema(
    id=LONG,
    city_id=LONG,
    forecast_date=DATE,
    temp_max=DecimalType(4, 1),
    temp_min=DecimalType(4, 1),
    precipitation_sum=DecimalType(5, 1),
    precipitation_probability_max=INT,
    wind_speed_max=DecimalType(5, 1),
    wind_gusts_max=DecimalType(5, 1),
    weather_code=INT,
    risk_score=DecimalType(5, 2),
    risk_level=STRING,
    updated_at=TIME,
)

SELECTIONS = schema(
    selection_id=LONG,
    cities=ArrayType(STRING),
    start_date=DATE,
    end_date=DATE,
    risk_levels=ArrayType(STRING),
)

BINARY_FILES = schema(file_id=LONG, file_name=STRING, content=BinaryType())
TEXT_FILES = schema(file_id=LONG, file_name=STRING, content=STRING)
