"""Builders for small test DataFrames. Omitted columns get neutral defaults."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from galewatch import schemas

FIRST_DAY = date(2024, 7, 1)
MORNING = datetime(2024, 7, 1, 6)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-07-01."""
    return FIRST_DAY + timedelta(days=day_number - 1)


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    decimal_columns = [
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    ]
    converted_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def _numbered(
    spark: SparkSession, schema: StructType, defaults: dict, rows
) -> DataFrame:
    id_column = schema.names[0]
    return make_dataframe(
        spark,
        schema,
        [{id_column: n} | defaults | row for n, row in enumerate(rows, start=1)],
    )


def silver(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a silver DataFrame with calm-weather defaults, numbering rows in input order."""
    calm_weather = dict.fromkeys(schemas.MEASURES, 0.0) | {
        "temperature_max": 20.0,
        "weather_code": 0,
    }
    location = {"city": "Alpha", "latitude": 33.5, "longtitude": -7.5}
    defaults = (
        calm_weather
        | location
        | {"run_id": 1, "date": FIRST_DAY, "extracted_at": MORNING}
    )
    return _numbered(spark, schemas.SILVER_RUNS, defaults, rows)


def response(days: int = 1, **lists: object) -> str:
    """Build a JSON API response for the first `days` of July. `lists` overrides daily arrays."""
    defaults = {name: [0] * days for name in schemas.DAILY_LISTS.values()}
    dates = [day(offset + 1).isoformat() for offset in range(days)]
    daily = defaults | {"time": dates, "temperature_2m_max": [20.0] * days} | lists
    return json.dumps({"daily": daily}, ensure_ascii=False)


def bronze(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {
        "run_id": 1,
        "city": "Alpha",
        "lat": 33.5,
        "lng": -7.5,
        "raw_response": response(),
        "extracted_at": MORNING.isoformat(),
    }
    return _numbered(spark, schemas.BRONZE, defaults, rows)


def city_list(spark: SparkSession, *rows: dict) -> DataFrame:
    return _numbered(
        spark, schemas.CITY_LIST, {"city": "Alpha", "lat": 33.5, "lng": -7.5}, rows
    )


def replies(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {
        "lat": 33.5,
        "lng": -7.5,
        "received_at": MORNING,
        "elapsed_ms": 100,
        "status": 200,
        "body": response(),
    }
    return _numbered(spark, schemas.REPLIES, defaults, rows)


def cities(spark: SparkSession, *names: str) -> DataFrame:
    return _numbered(spark, schemas.CITIES, {}, [{"city_name": name} for name in names])


def facts(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {"city_id": 1, "forecast_date": FIRST_DAY, "updated_at": MORNING}
    return _numbered(spark, schemas.FACTS, defaults, rows)


def files(spark: SparkSession, *contents: bytes | str) -> DataFrame:
    schema = (
        schemas.BINARY_FILES if isinstance(contents[0], bytes) else schemas.TEXT_FILES
    )
    return _numbered(
        spark, schema, {"file_name": "upload"}, [{"content": c} for c in contents]
    )


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect rows as tuples (scalars for one column), sorted by `by` or the selected columns."""
    columns = columns or df.columns
    rows = df.orderBy(*([by] if by else columns)).select(*columns).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]
