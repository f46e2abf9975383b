"""Parse delivered CSV result files and validate each record.

Each file has its own header, and an invalid record must be traceable to its position in the source
file. Spark's CSV reader supports neither, so files are read as lines and their fields are mapped to
the header with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions.text import (
    split_csv_line,
    decimal_number,
    is_missing,
    unquote,
    whole_number,
)
from lapledger.operators.checks import all_not_null
from lapledger.runtime.scratch import materialize
from lapledger.sources.schemas import (
    DOUBLE,
    KEYED_RESULT_SCHEMA,
    LONG,
    RAW_SCHEMAS,
    TEXT,
)

ACCEPTED = "ok"
VALUE_COLUMNS = KEYED_RESULT_SCHEMA.names
OPTIONAL_COLUMNS = ("position", "position_text")

# File names in a delivery folder start with the file id: ``17.csv`` or ``17_any_text.csv``.
_FILE_ID_PATTERN = r"^(-?[0-9]+)"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

_PARSERS_BY_TYPE = {
    LONG: whole_number,
    DOUBLE: decimal_number,
    TEXT: lambda text: F.when(~is_missing(text), text),
}


def _split_lines(content: Column) -> Column:
    """Strip the byte-order mark and split file content into non-empty lines."""
    text = F.regexp_replace(F.coalesce(content, F.lit("")), _BYTE_ORDER_MARK, "")
    return F.array_remove(F.split(text, r"\r?\n"), "")


def _parse_header(header: Column) -> Column:
    return F.coalesce(
        F.transform(split_csv_line(header), unquote), F.array().cast("array<string>")
    )


def _with_header_layout(df: DataFrame, header: Column) -> DataFrame:
    """Add the header's field count (``width``) and the value columns' 1-based positions (``places``, 0 if missing)."""
    header_names = F.col("_names")
    positions = F.array(
        *(F.array_position(header_names, name).cast("int") for name in VALUE_COLUMNS)
    )
    header_df = df.withColumn("_names", _parse_header(header))
    return header_df.withColumns(
        {"width": F.size(header_names), "places": positions}
    ).drop("_names")


def _validate_records(records_df: DataFrame) -> DataFrame:
    """Validate each ``raw_text``, adding its status (``verdict``) and, if accepted, its typed values."""
    passthrough_columns = records_df.drop("width", "places").columns
    split_df = records_df.withColumn("fields", split_csv_line(F.col("raw_text")))
    malformed_reason = F.when(F.array_contains("places", 0), "missing_column").when(
        F.size("fields") != F.col("width"), "field_count"
    )
    raw_values_df = split_df.select(
        *passthrough_columns,
        malformed_reason.alias("verdict"),
        *(
            unquote(F.get("fields", F.col("places")[i] - 1)).alias(name)
            for i, name in enumerate(VALUE_COLUMNS)
        ),
    )
    typed_df = raw_values_df.withColumns(
        {
            field.name: _PARSERS_BY_TYPE[field.dataType](F.col(field.name))
            for field in KEYED_RESULT_SCHEMA
        }
    )
    is_complete = all_not_null(
        *(name for name in VALUE_COLUMNS if name not in OPTIONAL_COLUMNS)
    )
    validated_df = typed_df.withColumn(
        "verdict",
        F.coalesce("verdict", F.when(is_complete, ACCEPTED).otherwise("bad_value")),
    )
    return validated_df.withColumns(
        {
            name: F.when(F.col("verdict") == ACCEPTED, F.col(name))
            for name in VALUE_COLUMNS
        }
    )


def parse_contents(deliveries_df: DataFrame) -> DataFrame:
    """Parse file contents into records with ``file_id``, ``issued_at``, ``record_no``, ``raw_text`` and ``verdict``.

    Lines are repartitioned before parsing so that one very large file does not cause a straggler task.
    """
    files_df = _with_header_layout(
        deliveries_df.withColumn("lines", _split_lines(F.col("content"))),
        F.get("lines", 0),
    )
    numbered_lines = F.posexplode_outer("lines").alias("record_no", "raw_text")
    lines_df = files_df.select(
        "file_id", "issued_at", "width", "places", numbered_lines
    )
    records_df = lines_df.filter(F.col("record_no") > 0).withColumn(
        "record_no", F.col("record_no").cast("long")
    )
    return _validate_records(records_df.repartition("file_id", "record_no"))


def _parse_file_id(file_name: Column) -> Column:
    missing_id_error = F.raise_error(
        F.concat(F.lit("a delivered file's name must begin with its id: "), file_name)
    )
    return F.coalesce(
        whole_number(F.regexp_extract(file_name, _FILE_ID_PATTERN, 1)), missing_id_error
    ).alias("file_id")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_id`` of each non-empty file in a folder without reading its content."""
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select(_parse_file_id(F.col("_metadata.file_name")))
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of files into records with ``file_id``, ``record_no``, ``raw_text`` and ``verdict``.

    No file is loaded fully into memory. Lines are materialized with their order within each file block. The first
    pass counts the lines per block and finds the header; the second offsets each line by the preceding blocks' count.
    """
    text_df = spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.regexp_replace("value", r"\r\z", "").alias("raw_text"),
    )
    lines_df = materialize(
        text_df.filter(F.col("raw_text") != "").withColumn(
            "line_id", F.monotonically_increasing_id()
        )
    )
    block_stats_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"),
        F.min("line_id").alias("first_id"),
        F.min_by("raw_text", "line_id").alias("first_line"),
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    block_offsets_df = block_stats_df.select(
        "file_name",
        "block",
        _parse_file_id(F.col("file_name")),
        (
            F.sum("lines").over(cumulative_window) - F.col("lines") - F.col("first_id")
        ).alias("shift"),
        F.first("first_line").over(cumulative_window).alias("header"),
    )
    records_df = lines_df.join(
        _with_header_layout(block_offsets_df, F.col("header")), ["file_name", "block"]
    ).select(
        "file_id",
        (F.col("line_id") + F.col("shift")).alias("record_no"),
        "raw_text",
        "width",
        "places",
    )
    return _validate_records(records_df.filter(F.col("record_no") > 0))


def get_accepted_records(records_df: DataFrame) -> DataFrame:
    """Return the valid records with their typed values, source file and record number."""
    return records_df.filter(F.col("verdict") == ACCEPTED).drop("verdict", "raw_text")


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return invalid records in the quarantine schema: ``file_id``, ``record_no``, ``reason`` and ``raw_text``."""
    rejected_df = records_df.filter(F.col("verdict") != ACCEPTED)
    return rejected_df.select(
        "file_id", "record_no", F.col("verdict").alias("reason"), "raw_text"
    )


def check_headers(deliveries_df: DataFrame) -> DataFrame:
    """Report each file's record count and how its header differs from the raw results schema."""
    expected_names = F.lit(RAW_SCHEMAS["race_results"].names)
    header_names = F.col("names")
    files_df = deliveries_df.select(
        "file_id", _split_lines(F.col("content")).alias("lines")
    )
    known_names = F.filter(
        header_names, lambda name: F.array_contains(expected_names, name)
    )
    report_df = files_df.withColumn("names", _parse_header(F.get("lines", 0))).select(
        "file_id",
        F.greatest(F.size("lines") - 1, F.lit(0)).cast("long").alias("record_count"),
        F.filter(
            expected_names, lambda name: ~F.array_contains(header_names, name)
        ).alias("missing_columns"),
        F.filter(
            header_names, lambda name: ~F.array_contains(expected_names, name)
        ).alias("extra_columns"),
        (
            known_names
            == F.filter(
                expected_names, lambda name: F.array_contains(header_names, name)
            )
        ).alias("in_order"),
    )
    columns_match = (F.size("missing_columns") == 0) & (F.size("extra_columns") == 0)
    return report_df.withColumn(
        "passed", (F.col("record_count") > 0) & columns_match & F.col("in_order")
    )
