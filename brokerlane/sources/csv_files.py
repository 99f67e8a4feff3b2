"""Loading of CSV exports into typed tables; malformed rows are set aside with their text and the reason."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlane.session import written
from brokerlane.sources.tables import SCHEMAS, nan_to_null, table_path

TEXT, FILE = "_malformed_text", "_malformed_file"
#: Quoted fields may hold commas, line breaks and doubled quotes.
FORMAT = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "enforceSchema": False}


def _whole(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.IntegerType, T.LongType))


def _parsed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the file with whole numbers still as doubles, since exports write 40 as 40.0."""
    fields = [T.StructField(f.name, T.DoubleType() if _whole(f) else f.dataType) for f in schema.fields]
    read = spark.read.schema(T.StructType([*fields, T.StructField(TEXT, T.StringType())]))
    rows = read.options(**FORMAT, columnNameOfCorruptRecord=TEXT).csv(path)
    return rows.withColumn(FILE, F.col("_metadata.file_path"))


def _reason(schema: T.StructType) -> Column:
    """Why the text of a row does not fit the schema: its number of fields, or the first value of another type."""
    texts = T.StructType([*(T.StructField(f.name, T.StringType()) for f in schema.fields), T.StructField(TEXT, T.StringType())])
    row = F.from_csv(F.col("text"), texts.simpleString()[7:-1].replace(":", " "), {"columnNameOfCorruptRecord": TEXT, "quote": '"', "escape": '"', "multiLine": "true"})
    wrong = []
    for f in schema.fields:
        kind = T.DoubleType() if _whole(f) else f.dataType
        value = row[f.name]
        fits = value.isNull() | (value == "") | value.try_cast(kind).isNotNull()
        if _whole(f):
            number = value.try_cast("double")
            fits = fits & F.coalesce(number == number.try_cast(f.dataType), number.isNull())
        wrong.append(F.when(~fits, F.concat(F.lit(f"{f.name} is not {f.dataType.simpleString()}: "), value)))
    return F.when(row[TEXT].isNotNull(), f"not {len(schema.fields)} fields").otherwise(F.coalesce(*wrong, F.lit("malformed")))


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(rows, malformed)`` of the CSV file or folder at ``path``, whose header must name the schema's columns.

    Empty fields, empty texts and NaN are NULL. A row with too few or too many fields, or
    with a value that is not of its column's type, is not in ``rows`` but in ``malformed``
    (file, text, reason). The file is parsed once.
    """
    parsed = written(_parsed(spark, path, schema), "csv-rows")
    whole = [f for f in schema.fields if _whole(f)]
    # Fractions and numbers too large for the column have parsed as doubles.
    misfit = F.lit(False)
    for f in whole:
        misfit = misfit | (F.col(f.name).isNotNull() & ~F.coalesce(F.col(f.name) == F.col(f.name).try_cast(f.dataType), F.lit(False)))
    good = parsed.filter(F.col(TEXT).isNull() & ~misfit)
    texts = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    as_parsed = F.to_csv(F.struct(*schema.names), {"quote": '"', "escape": '"'})
    bad = parsed.filter(F.col(TEXT).isNotNull() | misfit).select(F.col(FILE).alias("file"), F.coalesce(TEXT, as_parsed).alias("text"))
    return nan_to_null(good.select(*texts)), bad.withColumn("reason", _reason(schema))


def load_csv_tables(spark: SparkSession, root: str, names: list[str], out_dir: str) -> dict[str, str]:
    """Load ``<root>/<name>.csv`` for each name into ``<out_dir>/<name>.parquet``; returns the written paths.

    The malformed rows of all files are added to ``<out_dir>/malformed.parquet``.
    """
    paths = {}
    for name in names:
        rows, malformed = load_csv(spark, table_path(root, name, "csv"), SCHEMAS[name])
        paths[name] = table_path(out_dir, name)
        rows.write.parquet(paths[name])
        malformed.write.mode("append").parquet(posixpath.join(out_dir, "malformed.parquet"))
    return paths
