"""Validate landed price documents and flatten them into table rows."""

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from navledger.functions.evaluation import evaluate_once
from navledger.functions.json_documents import (
    extract_document_keys,
    parse_price_document,
    typed_point,
)
from navledger.functions.names import is_live_file_name, parse_landed_file_name
from navledger.functions.values import parse_code
from navledger.operators.ranks import top_n_per_group
from navledger.schemas import FILE_KEY, METADATA_FIELDS

VALID = "valid"
IGNORED = "ignored"


def _is_json_name() -> Column:
    return col("file_name").endswith(".json")


def _count_present(array_col: str) -> Column:
    return size(array_compact(array_col))


def filter_json_files(files: DataFrame) -> DataFrame:
    """Return landed files with a ``.json`` extension. Loads ignore all other files."""
    return files.filter(_is_json_name())


def filter_live_files(files: DataFrame) -> DataFrame:
    """Select live (latest price) files by file name, without parsing their bodies."""
    return files.filter(is_live_file_name(col("file_name")))


def filter_history_files(files: DataFrame) -> DataFrame:
    """Select non-live files by file name, without parsing their bodies."""
    return files.filter(~is_live_file_name(col("file_name")))


@lru_cache(maxsize=1)
def _build_validation_stages(context: SparkContext) -> list[dict[str, Column]]:
    """Build the column expressions for each validation stage.

    Cached per SparkContext because building them takes longer than parsing a small batch.
    """
    code = col("scheme_code")
    validation_status = (
        when(~_is_json_name(), IGNORED)
        .when(code.isNull(), "bad_name")
        .when(col("document").isNull(), "bad_json")
        .when(
            ~parse_code(col("document.meta.scheme_code")).eqNullSafe(code), "bad_code"
        )
        .when(col("points").isNull() | (size("points") == 0), "no_data")
        .when(
            _count_present("points.nav_date") < _count_present("document.data.date"),
            "bad_date",
        )
        .otherwise(VALID)
    )
    return [
        {
            **parse_landed_file_name(col("file_name")),
            "document": evaluate_once(parse_price_document(col("body"))),
        },
        {"points": evaluate_once(transform("document.data", typed_point))},
        {
            "load_date": coalesce("run_date", col("landed_at").cast("date")),
            "meta": col("document.meta"),
            "verdict": validation_status,
        },
    ]


def check_files(files: DataFrame) -> DataFrame:
    """Parse and validate landed files, setting ``verdict`` to ``valid`` or the first failed check.

    Adds the fields parsed from the file name (``scheme_code``, ``is_live``, ``run_date``), the
    ``load_date``, the document's ``meta``, and its ``points`` as typed dates and prices. Each file
    is accepted or rejected as a whole. An unparseable price becomes null and is not an error; an
    unparseable date rejects the file.
    """
    for columns in _build_validation_stages(files.sparkSession.sparkContext):
        files = files.withColumns(columns)
    return files.drop("document")


def valid_files(checked_files: DataFrame) -> DataFrame:
    """Return the files that passed validation."""
    return checked_files.filter(col("verdict") == VALID)


def filter_rejected_files(checked_files: DataFrame) -> DataFrame:
    """Return the ``.json`` files that failed validation, with their body and the ``reason``."""
    rejected = checked_files.filter(~col("verdict").isin(VALID, IGNORED))
    return rejected.select(*FILE_KEY, "body", col("verdict").alias("reason"))


def build_validation_report(checked_files: DataFrame) -> DataFrame:
    """Report each file's ``verdict``, with ``is_live`` and counts if valid, or its body if not."""
    is_valid = col("verdict") == VALID
    point_count = size("points").cast("bigint")
    return checked_files.select(
        "file_id",
        "file_name",
        "verdict",
        when(is_valid, col("is_live")).alias("is_live"),
        when(is_valid, point_count).alias("points"),
        when(is_valid, point_count - _count_present("points.nav")).alias("null_prices"),
        "landed_at",
        when(~is_valid, col("body")).alias("body"),
    )


def get_latest_files(files: DataFrame, key: str) -> DataFrame:
    """Return the most recently landed file for each value of ``key``."""
    latest_first = [desc("landed_at"), desc("file_id")]
    return top_n_per_group(files, [key], latest_first, 1).drop("place")


def price_rows(files: DataFrame) -> DataFrame:
    """Explode valid files into one price row per point, keeping the file key for lineage."""
    return files.select(
        "scheme_code", inline("points"), "is_live", "load_date", *FILE_KEY
    )


def metadata_rows(files: DataFrame) -> DataFrame:
    """Extract each scheme's metadata from its latest file among the given valid files."""
    metadata = files.select(
        "scheme_code", *[f"meta.{name}" for name in METADATA_FIELDS], *FILE_KEY
    )
    return get_latest_files(metadata, "scheme_code")


def with_change_type(after: DataFrame, before: DataFrame) -> DataFrame:
    """Mark each metadata row as ``inserted``, ``updated`` or ``unchanged`` since ``before``."""
    values = struct(*METADATA_FIELDS)
    change_type = (
        when(col("before").isNull(), "inserted")
        .when(col("before") != values, "updated")
        .otherwise("unchanged")
    )
    previous = before.select("scheme_code", values.alias("before"))
    return (
        after.join(previous, "scheme_code", "left")
        .withColumn("change_kind", change_type)
        .drop("before")
    )


def diff_metadata(stored: DataFrame, live: DataFrame) -> DataFrame:
    """Return a row per scheme and field whose non-null ``live`` value differs from ``stored``."""
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            col(f"stored.{name}").alias("stored_value"),
            col(f"live.{name}").alias("live_value"),
        )
        for name in METADATA_FIELDS
    ]
    live_value = col("live_value")
    return (
        stored.alias("stored")
        .join(live.alias("live"), "scheme_code")
        .select("scheme_code", inline(array(*comparisons)))
        .filter(live_value.isNotNull() & ~live_value.eqNullSafe(col("stored_value")))
    )


def count_json_keys(files: DataFrame) -> DataFrame:
    """Count landed documents by JSON key and location (``place``), with first/last seen dates."""
    return (
        filter_json_files(files)
        .select(
            col("landed_at").cast("date").alias("day"),
            explode(extract_document_keys(col("body"))).alias("place", "keys"),
        )
        .select("place", explode("keys").alias("key_name"), "day")
        .groupBy("place", "key_name")
        .agg(
            count("*").alias("file_count"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )
