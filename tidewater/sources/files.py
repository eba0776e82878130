"""File scans and sinks: Parquet, headered CSV, LIBSVM and catalog tables over folders."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, _parse_datatype_string

# CSV options that make a write followed by a read with the same schema lossless: nothing
# trimmed, RFC 4180 quote doubling, embedded line breaks, microsecond timestamps, NULL written
# as an unquoted empty field and empty text as a quoted empty field ("").
CSV_EXACT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named Parquet table from a folder of tables (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def as_schema(spec: StructType | str | Sequence[tuple]) -> StructType:
    """A ``StructType`` from a DDL string, a struct, or ``(name, type[, nullable])`` tuples."""
    if isinstance(spec, StructType):
        return spec
    if isinstance(spec, str):
        parsed = _parse_datatype_string(spec)
        if not isinstance(parsed, StructType):
            raise ValueError(f"not a row schema: {spec!r}")
        return parsed
    fields = []
    for item in spec:
        name, dtype = item[0], item[1]
        nullable = item[2] if len(item) > 2 else True
        if isinstance(dtype, str):
            dtype = _parse_datatype_string(dtype)
        if not isinstance(dtype, DataType):
            raise TypeError(f"field {name!r}: unsupported type {dtype!r}")
        fields.append(StructField(name, dtype, nullable))
    return StructType(fields)


def typed_table(spark: SparkSession, rows: Iterable, col_specs) -> DataFrame:
    """A seed or lookup table from local rows.

    ``col_specs`` is either a list of names (types inferred from the rows) or a schema as
    accepted by :func:`as_schema`. Meant for small, fixed tables such as lookups.
    """
    rows = list(rows)
    if isinstance(col_specs, (list, tuple)) and col_specs and all(isinstance(c, str) for c in col_specs):
        return spark.createDataFrame(rows, list(col_specs))
    return spark.createDataFrame(rows, as_schema(col_specs))


# A quoted empty field is read as this marker and turned back into empty text, because with
# an empty ``nullValue`` Spark would otherwise read both "" and an empty field as NULL. Text
# holding exactly one NUL character is the one value this cannot round-trip.
EMPTY_TEXT_MARKER = "\u0000"


def csv_scan(spark: SparkSession, path: str, schema=None, line_breaks: bool = True, **options) -> DataFrame:
    """Headered CSV. Without a schema every column is text; with one, no inference happens.

    An empty unquoted field is NULL and a quoted empty field ("") is empty text. Where no field
    holds a line break, pass ``line_breaks=False``: only then can a large file be read in parts.
    """
    exact = {**CSV_EXACT_OPTIONS, "multiLine": str(line_breaks).lower(), "emptyValue": EMPTY_TEXT_MARKER}
    reader = spark.read.options(**{**exact, **options})
    if schema is not None:
        reader = reader.schema(as_schema(schema))
    else:
        reader = reader.option("inferSchema", "false")
    return restore_empty_text(reader.csv(path))


def restore_empty_text(df: DataFrame) -> DataFrame:
    """Turn the empty-text marker of a CSV read back into empty text in every text column."""
    return df.select(*[
        F.when(F.col(f"`{f.name}`") == EMPTY_TEXT_MARKER, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def csv_export(df: DataFrame, path: str, mode: str = "errorifexists", **options) -> None:
    """Write headered CSV files without an index column, losslessly for :func:`csv_scan`."""
    opts = {k: v for k, v in {**CSV_EXACT_OPTIONS, **options}.items() if k not in ("multiLine", "mode")}
    df.write.mode(mode).options(**opts).csv(path)


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` as CSV to a new folder and read it back with ``df``'s own schema.

    Files are kept moderate in size, since each is read as a whole.
    """
    csv_export(df, path, maxRecordsPerFile="1000000")
    return csv_scan(df.sparkSession, path, df.schema)


# Stand-ins for line breaks inside text, and for the backslash that marks them.
_LINE_BREAKS = {"\\": "\\s", "\n": "\\n", "\r": "\\r"}


def _replace_text(df: DataFrame, pairs) -> DataFrame:
    changed = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            c = F.col(f"`{f.name}`")
            for old, new in pairs:
                c = F.replace(c, F.lit(old), F.lit(new))
            changed[f.name] = c
    return df.withColumns(changed)


def csv_lines_export(df: DataFrame, path: str, **options) -> None:
    """Write headered CSV with one line per row, whatever the texts hold, so that large files can
    be read in parts by :func:`csv_lines_scan`. Line breaks inside texts are written as ``\\n``."""
    csv_export(_replace_text(df, _LINE_BREAKS.items()), path, **options)


def csv_lines_scan(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read what :func:`csv_lines_export` wrote, line breaks inside texts restored."""
    pairs = [(new, old) for old, new in reversed(_LINE_BREAKS.items())]
    return _replace_text(csv_scan(spark, path, schema, line_breaks=False), pairs)


def parquet_scan(spark: SparkSession, path: str, schema=None, recursive: bool = False) -> DataFrame:
    """A folder of Parquet files, however many, read as one table.

    Spark packs many small files into each read task (``spark.sql.files.openCostInBytes``), so a
    folder of thousands of tiny files still gives a moderate number of tasks. ``recursive``
    reads files in sub-folders without turning folder names into columns.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(as_schema(schema))
    return reader.parquet(path)


# For writes of very many files: each task moves its own files into place when it ends. Otherwise the driver moves
# all of them one by one at the end, which takes longer than writing them.
MANY_FILES = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def parquet_by_value(df: DataFrame, column: str, path: str, groups: int | None = None) -> None:
    """Write one Parquet file for each value of ``column``, in a new folder ``path``; the files keep the column.

    Each file has its own folder. Spark lists very many of them faster below ``groups`` folders: more than 32 are
    listed side by side, in one task for each and all that is below it.
    """
    files, folders = df.withColumn("landed_file", F.col(column)).repartition("landed_file"), ["landed_file"]
    if groups:
        files, folders = files.withColumn("landed_group", F.pmod(F.hash("landed_file"), F.lit(groups))), ["landed_group", *folders]
    files.write.options(**MANY_FILES).partitionBy(*folders).parquet(path)


def parquet_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` (vector columns included) to a new Parquet folder and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def libsvm_scan(spark: SparkSession, path: str, num_features: int | None = None, cache: bool = True) -> DataFrame:
    """LIBSVM text as ``label double, features vector``; cached for reuse by default."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", str(num_features))
    df = reader.load(path)
    return df.cache() if cache else df


def libsvm_export(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Write a ``label, features`` frame as LIBSVM text (one-based ascending indices)."""
    df.select(F.col(label).cast("double").alias("label"), F.col(features).alias("features")) \
        .write.mode("errorifexists").format("libsvm").save(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace both the data and the schema stored at ``path``.

    A Parquet overwrite is not atomic: readers of ``path`` during the write may see it empty.
    """
    df.write.mode("overwrite").format(fmt).option("overwriteSchema", "true").save(path)


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Drop any external table called ``name`` and register a new one over the files at
    ``path``; returns the table read through SQL.

    Dropping an external table leaves its files alone. A managed table of that name is not
    dropped (that would delete its data); a ``ValueError`` is raised instead.
    """
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind not in ("EXTERNAL", "TEMPORARY", "VIEW"):
            raise ValueError(f"{name} is a {kind.lower()} table; not dropping it")
    spark.sql(f"DROP TABLE IF EXISTS {quoted}")
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {quoted} USING {fmt} LOCATION '{location}'")
    return spark.sql(f"SELECT * FROM {quoted}")


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """An inventory ``path, size, modified_at`` of the files under ``path``.

    Uses the ``binaryFile`` source without its ``content`` column, so no file is read.
    """
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", str(recursive).lower())
            .load(path)
            .select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified_at")))
