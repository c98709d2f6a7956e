"""CSV exports that round-trip losslessly.

Files follow RFC 4180: a header, doubled quotes and quoted line breaks. Null is an empty field and an empty
string is `""`. Spark's defaults would trim whitespace, escape with backslashes and read both as null.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.sources.folders import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str, folder_by: str | None = None) -> None:
    """Write `df` as CSV, overwriting the previous export and optionally partitioning by `folder_by`.

    Raises `FileExistsError` if `path` contains anything but a previous export, to avoid data loss from a mistyped path.
    """

    def is_export_entry(name: str) -> bool:
        is_part_file = name.startswith("part-") and name.endswith(".csv")
        is_partition_dir = folder_by is not None and name.startswith(f"{folder_by}=")
        return (
            is_part_file
            or is_partition_dir
            or name in ("_SUCCESS", "_temporary")
            or name.endswith(".crc")
        )

    if unexpected_names := [
        name
        for name in Folder(df.sparkSession, path).names()
        if not is_export_entry(name)
    ]:
        raise FileExistsError(
            f"{path} is not a CSV export: it holds {min(unexpected_names)}"
        )
    partition_cols = [folder_by] if folder_by else []
    # Multiline CSV files are not splittable, so rebalance to keep them evenly and moderately sized.
    writer = df.hint("rebalance", *partition_cols).write.partitionBy(partition_cols)
    writer.options(**_CSV_OPTIONS, partitionOverwriteMode="static").csv(
        path, mode="overwrite"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all CSV files under `path` recursively. The read fails on a header or type mismatch."""
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "recursiveFileLookup": True,
        # An empty field is always null. A sentinel that never occurs in the data preserves "" as an empty string.
        "nullValue": uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(path)
