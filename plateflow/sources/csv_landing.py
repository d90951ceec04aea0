"""Strict reading of CSV exports, for landing jobs that take a record in as it stands or set it aside whole.

Records are read as text first, so that a rejected one keeps its original wording,
then cut into fields and typed. A value must be written in its type's plain form:
nothing is rounded, trimmed or guessed. All checks see all columns, so what is
selected later never changes which records are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, LongType, StringType, StructType, TimestampNTZType

from plateflow.sources.csv_io import CSV_READ_OPTIONS
from plateflow.sources.schemas import WRONG_FIELDS


def plain_form(dtype: DataType) -> str | None:
    """Pattern of the texts that stand for a value of the type; None if any text does."""
    if isinstance(dtype, StringType):
        return None
    if isinstance(dtype, (IntegerType, LongType)):
        return r"^-?[0-9]+$"
    if isinstance(dtype, DecimalType):
        return r"^-?[0-9]+(\.[0-9]{1,%d})?$" % dtype.scale
    if isinstance(dtype, DateType):
        return r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    if isinstance(dtype, TimestampNTZType):
        return r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
    raise ValueError(f"no plain form for {dtype.simpleString()}")


def read_records(spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True) -> DataFrame:
    """The records of a CSV folder as text, in the column ``record``; raises if the header names other columns.

    With ``line_breaks`` quoted fields may span lines, so each file is read by one
    task; without it large files are split.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS, multiLine=line_breaks)
    header = reader.csv(path).columns
    if header != schema.fieldNames():
        raise ValueError(f"{path} has the columns {header}, not {schema.fieldNames()}")
    # No record fits a schema of one column, and what doesn't fit is handed over as it was written.
    # The exception is a record of one field, which comes as that field.
    whole = reader.options(columnNameOfCorruptRecord="record", enforceSchema=True).schema("field string, record string").csv(path)
    return whole.select(F.coalesce("record", "field", F.lit("")).alias("record"))


def typed_records(records: DataFrame, schema: StructType, null_text: str) -> DataFrame:
    """``record``, the typed columns, and ``misfits``: the columns whose text has another type, as ``column:type``.

    A field that is exactly ``null_text``, quoted or not, is NULL; an empty field is
    the empty text. A record with too few or too many fields has the misfit ``WRONG_FIELDS``.
    """
    texts = ", ".join(f"`{name}` string" for name in ("misfit", *schema.fieldNames()))
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "enforceSchema")}
    fields = F.from_csv("record", texts, options | {"columnNameOfCorruptRecord": "misfit"})
    cut = records.select("record", fields.alias("f"))

    typed, checks = [], [F.when(F.col("f.misfit").isNotNull(), F.lit(WRONG_FIELDS))]
    for field in schema.fields:
        text = F.coalesce(F.col("f")[field.name], F.when(F.col("f.misfit").isNull(), F.lit("")))
        text = F.when(text != null_text, text)
        pattern = plain_form(field.dataType)
        value: Column = text if pattern is None else F.when(text.rlike(pattern), text.try_cast(field.dataType))
        typed.append(value.alias(field.name))
        if pattern is not None:
            checks.append(F.when(F.col("f.misfit").isNull() & text.isNotNull() & value.isNull(), F.lit(f"{field.name}:type")))
    return cut.select("record", *typed, F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("misfits"))

