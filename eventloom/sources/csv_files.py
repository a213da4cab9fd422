"""CSV reader and writer that round-trip values losslessly.

Files follow RFC 4180: quotes are escaped by doubling and backslashes are literal. Null is written as an
empty field and the empty string as ``""``, so no string has to be reserved as a null marker.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from eventloom.schema import Columns, to_ddl

# Limit file size because multiline CSV is not splittable: each file is read by a single task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def create_csv_writer(df: DataFrame, *, split_files: bool = True) -> DataFrameWriter:
    """Create a CSV writer for ``df`` that includes a header row."""
    rows_per_file = ROWS_PER_FILE if split_files else 0
    return df.write.format("csv").options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    )


def read_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read ``columns`` from the files written by ``create_csv_writer`` under ``path``."""
    # Spark substitutes nullValue for unquoted empty fields, then reads any matching value as null.
    # Use a unique sentinel because the default, an empty string, would also turn a quoted "" into null.
    options = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}
    return (
        spark.read.schema(to_ddl(columns)).options(**options).csv(path).select(*columns)
    )
