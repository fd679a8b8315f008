"""Readers and writers for headered CSV, raw text lines and Parquet.

Quoting follows the exports: values are wrapped in double quotes when they
hold a comma, and a quote inside a value is doubled (``escape='"'``).  Spark's
default backslash escape would split such a field and shift later columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schemas import normalise_name

CSV_OPTIONS: dict[str, str] = {"header": "true", "escape": '"', "quote": '"'}


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | str | None = None,
    infer: bool = True,
    **options: str,
) -> DataFrame:
    """Read headered CSV.

    With ``infer`` the column types are inferred from the values (an extra
    pass over the files); without it every column is text, so leading zeros
    such as ``07`` survive.  An explicit ``schema`` skips inference.
    """
    reader = spark.read.options(**CSV_OPTIONS).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more Parquet datasets; the schema comes from the files."""
    return spark.read.parquet(*paths)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per text line in column ``value``, header lines included."""
    return spark.read.text(list(paths) if not isinstance(paths, str) else paths)


def parse_delimited(c: Column | str, n_fields: int, prefix: str = "f") -> Column:
    """Split a CSV line into a struct of ``n_fields`` text fields, honouring quotes.

    Fields are named ``f0 .. f{n-1}``; a doubled quote inside a quoted value
    is one quote character.  The split runs as the native ``from_csv``
    expression, not as a per-row Python parser.
    """
    ddl = ", ".join(f"{prefix}{i} STRING" for i in range(n_fields))
    line = F.col(c) if isinstance(c, str) else c
    return F.from_csv(line, ddl, {"escape": '"', "quote": '"', "mode": "PERMISSIVE"})


def drop_header_rows(df: DataFrame, c: Column | str, header_value: str) -> DataFrame:
    """Remove header lines found among the data, before any cast.

    A row is a header when ``c`` equals ``header_value`` (compared trimmed and
    case-insensitively).
    """
    col = F.col(c) if isinstance(c, str) else c
    return df.where(~F.coalesce(F.lower(F.trim(col)) == header_value.strip().lower(), F.lit(False)))


def conform(df: DataFrame, mapping: Mapping[str, str | int] | None = None) -> DataFrame:
    """Rename columns to the library's names.

    With no ``mapping`` every column is renamed by ``normalise_name``
    (trimmed, lower case, underscores), so ``'AREA '`` and ``area`` meet.
    A mapping ``{target: source}`` keeps and orders columns; a source is a
    header compared trimmed and case-insensitively, or a zero-based position.
    """
    if mapping is None:
        return df.select(*[F.col(f"`{c}`").alias(normalise_name(c)) for c in df.columns])
    by_name = {normalise_name(c): c for c in df.columns}
    cols = []
    for target, source in mapping.items():
        if isinstance(source, int):
            cols.append(F.col(f"`{df.columns[source]}`").alias(target))
        else:
            original = by_name.get(normalise_name(source))
            if original is None:
                raise KeyError(f"no column matches {source!r}; columns are {df.columns}")
            cols.append(F.col(f"`{original}`").alias(target))
    return df.select(*cols)


def register_views(**frames: DataFrame) -> None:
    """Name DataFrames as temporary views for SQL text."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def register_file_view(spark: SparkSession, name: str, path: str, fmt: str = "parquet", **options: str) -> None:
    """Expose a CSV or Parquet path as a temporary SQL view."""
    opts = dict(options)
    if fmt == "csv":
        opts = {**CSV_OPTIONS, **opts}
    reader = spark.read.format(fmt).options(**opts)
    reader.load(path).createOrReplaceTempView(name)


def register_conformed_views(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet", **options: str) -> None:
    """Expose each path as a temporary SQL view of its name, with the library's column names."""
    for name, path in paths.items():
        register_file_view(spark, name, path, fmt, **options)
        register_views(**{name: conform(spark.table(name))})


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write Parquet; by default the write fails if ``path`` exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def convert_to_parquet(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: T.StructType | None = None,
    transform=None,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Read one headered CSV dataset and write it as Parquet.

    Types are inferred unless ``schema`` is given.  ``transform`` runs
    before the write, e.g. to add a date and a year to partition by.
    """
    df = read_csv(spark, src, schema=schema, infer=schema is None)
    if transform is not None:
        df = transform(df)
    write_parquet(df, dst, mode=mode, partition_by=partition_by)
