"""CSV and JSON sources and sinks for billing files, exports and saved results.

Billing data often arrives as CSV files. Readers declare their types (no
inference pass over the data) and match columns by name, so that neither the
order of a file's columns nor the number of files matters. A CSV read applies
one header to all its files, so files are first grouped by theirs; the
executors read the header lines, and the driver only learns which files go
together.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.sources.exports import ExportMapping, detect_layout

#: Under these options text survives a round trip: a null (nothing) differs from an empty text (two quotes), and
#: blanks, quotes and line breaks stay as they are.
EXACT_CSV = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

#: What the reader puts for two quotes, as it would take an empty text for a null. A private character, so no text has it.
_EMPTY = "\ue000"

#: Prepared billing: labelled service-days.
BILLING_SCHEMA = (
    "account_id bigint, provider string, service string, date date, cost decimal(38,10), region string, "
    "is_anomaly boolean, anomaly_severity string"
)

# The canonical billing table and its optional label columns.
CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("provider", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("cost", T.DecimalType(28, 10)),
    ]
)
LABELLED_SCHEMA = T.StructType(
    [
        *CANONICAL_SCHEMA.fields,
        T.StructField("currency", T.StringType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("anomaly_severity", T.StringType()),
    ]
)

# Column names of the export layouts that canonical billing can be written in.
EXPORT_LAYOUTS = {
    "azure": {"date": "UsageDateTime", "service": "MeterCategory", "cost": "PreTaxCost", "region": "ResourceLocation"},
    "generic": {
        "date": "date",
        "provider": "Cloud Vendor",
        "service": "Product Name",
        "region": "Location",
        "cost": "Cost Amount",
    },
}


def files_by_header(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """The header lines of all files under ``paths``, each with the files that have it."""
    lines = spark.read.text(list(paths)).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at")
    )
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    groups = first.groupBy(F.ltrim("header", F.lit("\ufeff")).alias("header")).agg(F.sort_array(F.collect_list("file_path")).alias("files"))
    return {row["header"]: row["files"] for row in groups.orderBy("header").collect()}


def _text_columns(spark: SparkSession, header: str, files: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(name, T.StringType()) for name in next(csv.reader([header]))])
    raw = spark.read.schema(schema).options(**EXACT_CSV, mode="FAILFAST", emptyValue=_EMPTY).csv(files)
    return raw.replace(_EMPTY, "")


def _typed(raw: DataFrame, field: T.StructField) -> Column:
    if field.name not in raw.columns:
        return F.lit(None).cast(field.dataType)
    text = F.col(f"`{field.name}`")
    return text if isinstance(field.dataType, T.StringType) else F.nullif(text, F.lit("")).cast(field.dataType)


def read_csv_by_name(spark: SparkSession, paths: Sequence[str], schema: str | T.StructType) -> DataFrame:
    """All CSV files under ``paths`` as one typed table.

    Columns are found by name in each file's header. One that a file lacks is
    null there; others than those of ``schema`` are left out. A value that does
    not fit its type is an error.
    """
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    out = None
    for header, files in files_by_header(spark, paths).items():
        raw = _text_columns(spark, header, files)
        rows = raw.select(*[_typed(raw, f).alias(f.name) for f in fields])
        out = rows if out is None else out.unionByName(rows)
    return spark.createDataFrame([], T.StructType(fields)) if out is None else out


def read_billing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Prepared billing from CSV files, any number of them for each provider."""
    return read_csv_by_name(spark, paths, BILLING_SCHEMA)


def read_billing_csv(spark: SparkSession, path: str, labelled: bool = False) -> DataFrame:
    """Canonical (or labelled) billing from CSV files with a header."""
    return read_csv_by_name(spark, [path], LABELLED_SCHEMA if labelled else CANONICAL_SCHEMA)


def read_export_csv(spark: SparkSession, paths: Sequence[str]) -> list[tuple[ExportMapping, DataFrame]]:
    """Raw export files grouped by header, each group read with every column as text.

    Returns the recognised layout and the all-text DataFrame of each group.
    A file that Spark cannot parse fails the read, as an unreadable upload should.
    """
    groups = (_text_columns(spark, header, files) for header, files in files_by_header(spark, paths).items())
    return [(detect_layout(df.columns), df) for df in groups]


def to_export_layout(canonical: DataFrame, layout: str) -> DataFrame:
    """Canonical billing renamed to a vendor export layout, every value as text."""
    names = EXPORT_LAYOUTS[layout]
    cols = []
    for field, header in names.items():
        c = F.col(field)
        if field == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.cast("string").alias(header))
    return canonical.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header (a new folder; nothing is replaced)."""
    df.write.mode("errorifexists").options(**EXACT_CSV).csv(path)


def read_results(spark: SparkSession, path: str, schema: str | T.StructType, fmt: str = "json") -> DataFrame:
    """One saved table read back with its declared schema."""
    return read_csv_by_name(spark, [path], schema) if fmt == "csv" else spark.read.schema(schema).format(fmt).load(path)


def write_json(df: DataFrame, path: str, append: bool = False) -> None:
    """Write a table as JSON lines; with ``append`` new files join the folder."""
    df.write.mode("append" if append else "errorifexists").option("timestampNTZFormat", EXACT_CSV["timestampNTZFormat"]).json(path)
