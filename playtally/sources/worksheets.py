"""Read and write rule worksheets as CSV files for spreadsheet import and export."""

import csv
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    url_decode,
    when,
)

from playtally.sources.csv_folders import export_csv
from playtally.sources.folders import Folder
from playtally.sources.schemas import SchemaError, enforce_schema

RULE_COLUMNS = ("filter_name", "filter_value")

_BYTE_ORDER_MARK = "\ufeff"
# Spark's CSV reader either requires an explicit line separator or alters line breaks inside quoted rules.
_RECORD_PATTERN = r"""(?!\z)((?:[^"\r\n]++|"[^"]*+")*+)(?:\r\n|\n|\r|\z)"""
_FIELD_PATTERN = r""",((?:[^",]++|"[^"]*+")*+)"""


def write_worksheets(catalog: DataFrame, path: str) -> None:
    """Write one directory per worksheet. Files also store the sheet name, as paths cannot hold arbitrary text."""
    export_csv(
        enforce_schema(catalog, "rule_sheet").withColumn("sheet", col("sheet_nm")),
        path,
        folder_by="sheet",
    )


def save_worksheet(catalog: DataFrame, sheet: str, folder: str) -> str:
    """Write one worksheet to a new spreadsheet-style `<sheet>.csv` file in `folder` and return its path.

    The file has a byte-order mark, CRLF line endings, rules in sheet order, and an empty comment column.
    """
    destination = Folder(catalog.sparkSession, folder)
    name = f"{sheet}.csv"
    if name in destination.names():
        raise FileExistsError(f"There is already a file {destination.path}/{name}")
    rules = (
        catalog.filter(col("sheet_nm") == sheet)
        .orderBy("sheet_row")
        .select(*RULE_COLUMNS)
        .collect()
    )
    header = ("filter_value", "comment", "filter_name")
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [header, *((body, "", rule_name) for rule_name, body in rules)]
    )
    destination.write_note(name, _BYTE_ORDER_MARK + buffer.getvalue())
    return f"{destination.path}/{name}"


def read_worksheets(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read a rule catalog from UTF-8 CSV files, with any line endings and an optional byte-order mark.

    Columns are matched by header and unknown ones are ignored. `filter_name` and `filter_value` are required.
    If absent, `sheet_nm` defaults to the file stem and `sheet_row` to the 1-based record number.
    """
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    text = regexp_replace("value", f"^{_BYTE_ORDER_MARK}", "")
    sheets = files.select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias("file"),
        regexp_extract_all(text, lit(_RECORD_PATTERN)).alias("records"),
        (regexp_count(text, lit('"')) % 2 == 1).alias("has_open_quote"),
    ).withColumn("header", _parse_fields(coalesce(get("records", 0), lit(""))))
    for file, header, has_open_quote in sheets.select(
        "file", "header", "has_open_quote"
    ).collect():
        errors = [f"{name} is missing" for name in RULE_COLUMNS if name not in header]
        if errors := errors + ["a quote is never closed"] * has_open_quote:
            raise SchemaError(f"The worksheet {file}: {'; '.join(errors)}")

    def get_field(name: str, default: Column | None = None) -> Column:
        position = array_position("header", name).cast("int")
        return when(
            position > 0, get(_parse_fields(col("record")), position - 1)
        ).otherwise(default)

    records = sheets.select(
        "file", "header", posexplode("records").alias("number", "record")
    ).filter("number > 0")
    return records.select(
        get_field("sheet_nm", regexp_replace("file", r"\.[^.]*$", "")).alias(
            "sheet_nm"
        ),
        get_field("sheet_row", col("number").cast("string"))
        .cast("int")
        .alias("sheet_row"),
        *(get_field(name).alias(name) for name in RULE_COLUMNS),
    )


def _parse_fields(record: Column) -> Column:
    """Parse a CSV record into an array of values. An empty field becomes null, and `""` becomes an empty string."""

    def parse_field(field: Column) -> Column:
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unquoted).when(field != "", field)

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN)), parse_field
    )
