"""Headerless tab-separated export and import.

Text may hold tabs, newlines, quotes and backslashes, so fields are quoted and
escaped on write and parsed multi-line on read; an empty field is NULL both ways.
A file with such text can't be split between tasks, so no file is written larger than one task reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TSV_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


#: Rows of one text file at most, as it is read by one task.
ROWS_PER_FILE = 200_000


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write rows as tab-separated text files without a header."""
    (df.write.mode(mode).option("maxRecordsPerFile", rows_per_file)
        .options(**TSV_OPTIONS, quoteAll="false", escapeQuotes="true", lineSep="\n")
        .csv(path))


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headerless tab-separated folder with a fixed schema."""
    return (spark.read.schema(schema)
            .options(**TSV_OPTIONS, multiLine="true", mode="FAILFAST")
            .csv(path))
