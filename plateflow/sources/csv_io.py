"""CSV input and output in the export layout of the source system.

Input files have one header line, comma separators and double-quoted fields
with inner quotes doubled; an empty unquoted field is NULL and ``""`` is the
empty string. Files that write NULL as a text of their own are read by naming it. Output files are headerless, quote a field only when it holds a
comma, quote or line break, write NULL as an empty field and keep decimal scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plateflow.sources.store import join_path, write_table

CORRUPT = "_corrupt_record"

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    # An unquoted empty field takes this marker, which no text has, and reads as NULL;
    # a quoted empty field ("") takes emptyValue.
    "nullValue": "\u0000",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "enforceSchema": "false",
}


def load_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True, null_text: str | None = None
) -> DataFrame:
    """Typed read of a CSV folder; malformed records keep their raw text in ``_corrupt_record``.

    The declared schema is applied as is (``inferSchema`` is never used).
    With ``line_breaks`` quoted fields may span lines, so each file is read by one
    task; without it large files are split. Spark checks only the columns that are
    selected, so split good from malformed records with :func:`load_csv_table`.
    ``null_text`` (such as ``\\N``) stands for NULL besides the empty unquoted field.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])
    reader = spark.read.options(**CSV_READ_OPTIONS, multiLine=line_breaks)
    if null_text is not None:
        reader = reader.option("nullValue", null_text)
    return reader.schema(with_corrupt).csv(path)


def load_csv_table(
    spark: SparkSession, path: str, schema: StructType, parsed_path: str, line_breaks: bool = True,
    null_text: str | None = None,
) -> tuple[DataFrame, DataFrame, int, int]:
    """Loads one table; all records are parsed in full once and written to ``parsed_path``.

    Returns the well-formed rows (declared columns only), the malformed ones
    with their raw text, the number of records read and the number of malformed ones.
    """
    df = write_table(load_csv(spark, path, schema, line_breaks, null_text), parsed_path)
    bad = df.filter(F.col(CORRUPT).isNotNull())
    good = df.filter(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields])
    return good, bad, df.count(), bad.count()


def load_csv_sources(spark: SparkSession, folders: dict[str, str], schemas: dict[str, StructType], side_folder: str) -> DataFrame:
    """Loads several CSV tables; one report row per table (rows_loaded, rows_malformed)."""
    rows = []
    for name, path in folders.items():
        _, _, loaded, bad = load_csv_table(spark, path, schemas[name], join_path(side_folder, name))
        rows.append((name, loaded, bad))
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_malformed bigint")


CSV_WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Writes ``df`` as headerless CSV to ``path`` (replacing it) and returns the lines.

    ``single_file`` keeps one ordered file, meant for small report tables such
    as one row per day; large tables should pass ``False``.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return df.sparkSession.read.text(path).withColumnRenamed("value", "line")
