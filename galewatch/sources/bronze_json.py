"""Bronze file I/O for JSON Lines and the legacy format of one JSON array per run."""

import zlib

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from galewatch.functions.parsing import parse_finite_double
from galewatch.functions.responses import STRICT_JSON_OPTIONS, is_json, nan_as_null
from galewatch.layers.arrival import derive_run_id
from galewatch.plans.checkpoints import checkpoint
from galewatch.plans.execution import ensure_parallelism
from galewatch.schemas import BRONZE
from galewatch.sources.files import qualify_path, last_modified, require_path
from galewatch.sources.uploads import ImportResult, explode_records

# Gzip is not splittable, so cap the number of records a single task has to read from one file.
RECORDS_PER_GZIP_FILE = 10_000

_RECORD_ARRAY_SCHEMA = (
    "array<struct<city: string, lat: string, lng: string, admin_name: string,"
    " raw_response: string, extracted_at: string>>"
)
_RESPONSE_ARRAY_SCHEMA = "array<struct<raw_response: variant>>"


def to_bronze_json_lines(records: DataFrame) -> DataFrame:
    """Serialize each record as one JSON line, keeping nulls and leaving non-ASCII text unescaped.

    Object and array responses are embedded without re-serializing, which preserves numbers
    exactly. Their line breaks can only be whitespace, so they are safe to replace. Any other
    response is stored as a JSON string, since an embedded string would lose its quotes on read.
    """
    response = F.col("raw_response")
    envelope = F.struct(*(name for name in BRONZE.names if name != "raw_response"))
    json_options = {"ignoreNullFields": "false"}
    nested = F.concat(
        F.regexp_replace(F.to_json(envelope, json_options), r"\}\z", ""),
        F.lit(',"raw_response":'),
        F.replace(
            F.replace(response, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
        ),
        F.lit("}"),
    )
    quoted = F.to_json(envelope.withField("raw_response", response), json_options)
    is_object_or_array = response.rlike(r"\A\s*+[\[{]") & is_json(response)
    return records.select(
        F.when(is_object_or_array, nested).otherwise(quoted).alias("line")
    )


def write_bronze(records: DataFrame, path: str, gzipped: bool = False) -> None:
    """Overwrite a bronze directory with JSON Lines files, which unlike a JSON array are splittable.

    `gzipped` files are not splittable, so their record count is capped instead.
    """
    writer = to_bronze_json_lines(records).write.mode("overwrite")
    if gzipped:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=RECORDS_PER_GZIP_FILE
        )
    writer.text(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read the records in a bronze directory, with each response as JSON text.

    Records without a `run_id` share one derived from the path and its modification time.
    """
    require_path(spark, path, "bronze records")
    modified_ms = last_modified(spark, path)
    source_hash = zlib.crc32(f"{qualify_path(spark, path)} {modified_ms}".encode())
    run_id = F.coalesce(
        "run_id", F.lit(derive_run_id(modified_ms // 1000, source_hash))
    )
    records = load_bronze(spark.read, path).withColumn("run_id", run_id)
    # Spark packs small files into slightly fewer partitions than cores; that isn't worth a shuffle.
    return ensure_parallelism(records, "record_id", enough=0.5)


def load_bronze(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read bronze JSON Lines as a batch or a stream.

    A malformed line fails the job, as skipping it would silently drop forecasts.
    """
    return reader.schema(BRONZE).json(path, mode="FAILFAST")


def import_bronze_arrays(files: DataFrame) -> ImportResult:
    """Import bronze records from files that each contain one run as a JSON array.

    `run_id` is the file ID and `record_id` is the record's position in the array. An unquoted NaN
    is read as null. A file that is not one complete array of objects is rejected entirely.
    """
    text = F.col("text")
    is_array = text.rlike(r"\A\s*+\[") & is_json(text)
    sanitized = files.withColumn("text", nan_as_null(F.col("content").cast("string")))
    parsed_arrays = (
        F.from_json(text, s, STRICT_JSON_OPTIONS)
        for s in (_RECORD_ARRAY_SCHEMA, _RESPONSE_ARRAY_SCHEMA)
    )
    records = F.when(is_array, _with_json_responses(*parsed_arrays))
    parsed = checkpoint(
        sanitized.select("file_id", "file_name", records.alias("records"))
    )
    is_valid = F.coalesce(
        F.forall("records", lambda record: record.isNotNull()), F.lit(False)
    )

    record = F.col("record")
    rows = explode_records(parsed.where(is_valid), "record_id").select(
        F.col("record_id").cast("long"),
        F.col("file_id").alias("run_id"),
        "record.city",
        parse_finite_double(record["lat"]).alias("lat"),
        parse_finite_double(record["lng"]).alias("lng"),
        "record.admin_name",
        "record.raw_response",
        "record.extracted_at",
    )
    reason = F.lit("not one complete JSON array of objects").alias("reason")
    return ImportResult(
        rows, parsed.where(~is_valid).select("file_id", "file_name", reason)
    )


def _with_json_responses(records: Column, variants: Column) -> Column:
    """Set each `raw_response` to its variant serialized as JSON, falling back to the text.

    Both are needed: parsing as text strips a string's quotes, and variants reject duplicate keys.
    """

    def merge_response(record: Column, variant_record: Column) -> Column:
        text = record["raw_response"]
        variant = variant_record["raw_response"]
        response = F.when(text.isNotNull(), F.coalesce(F.to_json(variant), text))
        return record.withField("raw_response", response)

    return F.zip_with(records, F.coalesce(variants, F.array()), merge_response)
