"""Ingestion of raw vendor exports into canonical daily billing.

Each export is read with every column as text, recognised by its headers,
normalised row by row, split into kept and rejected rows, and summed to the
canonical grain. The ingest job stores the canonical table, a quarantine of
rejected rows with their reason, and one profile row per export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.sources import exports, storage
from spendscope.sources.tables import job_folder, read_table

EXPORT_TABLES = ["cur_export", "azure_export", "gcp_export", "generic_export"]

MAPPING_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("header", T.StringType()),
    ]
)


class EmptyExport(ValueError):
    """Raised when every row of an export is rejected."""


def read_export(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """An export with every column read as text."""
    df = read_table(spark, base_dir, name)
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def _normalised_all(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict]:
    parts, mappings = [], {}
    for name in EXPORT_TABLES:
        raw = read_export(spark, base_dir, name)
        mappings[name] = exports.detect_layout(raw.columns)
        parts.append(exports.normalize_export(raw, name, mappings[name]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, mappings


def export_column_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each export's recognised layout and the original header feeding each field."""
    rows = []
    for name in EXPORT_TABLES:
        rows += exports.detect_layout(read_export(spark, base_dir, name).columns).rows(name)
    return spark.createDataFrame(rows, MAPPING_SCHEMA)


def normalize_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export row coerced to canonical typed fields, before any row is rejected."""
    return _normalised_all(spark, base_dir)[0]


def _rejects(normalised: DataFrame) -> DataFrame:
    return normalised.withColumn("reason", exports.reject_reason(normalised)).where(F.col("reason").isNotNull())


def reject_invalid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine rejected export rows with their reason, and count them per source and reason.

    An export whose every row is rejected fails the job before anything is written.
    """
    normalised = _with_reasons(spark, base_dir)
    folder = f"{job_folder(spark, 'ingest_exports', base_dir)}/quarantine"
    path = storage.write_snapshot(normalised.where(F.col("reason").isNotNull()), folder)
    normalised.unpersist()
    return _reject_counts(spark.read.parquet(path))


def _reject_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


def _with_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """All export rows, normalised, with the reason of each rejected one. Raises where an export keeps no row."""
    normalised, _ = _normalised_all(spark, base_dir)
    normalised = normalised.withColumn("reason", exports.reject_reason(normalised)).persist()
    kept = normalised.groupBy("source").agg(F.count_if(F.col("reason").isNull()).alias("kept"))
    kept_per_source = {r["source"]: r["kept"] for r in kept.collect()}
    empty = [name for name in EXPORT_TABLES if kept_per_source.get(name, 0) == 0]
    if empty:
        normalised.unpersist()
        raise EmptyExport(f"every row was rejected in: {', '.join(empty)}")
    return normalised


def _profile(canonical: DataFrame, rejected_counts: DataFrame, mapping_rows: DataFrame) -> DataFrame:
    prof = canonical.groupBy("source").agg(
        F.sort_array(F.collect_set("provider")).alias("providers"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("service").alias("services"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"),
        F.sum("cost").cast("decimal(38,10)").alias("total_cost"),
    )
    rej = rejected_counts.groupBy("source").agg(F.sum("rows").alias("rejected_rows"))
    cols = mapping_rows.groupBy("source", "format").agg(
        F.max(F.when(F.col("field") == "date", F.col("header"))).alias("date_column"),
        F.max(F.when(F.col("field") == "cost", F.col("header"))).alias("cost_column"),
    )
    return cols.join(prof, "source", "left").join(rej, "source", "left").select(
        "source",
        "format",
        F.coalesce("providers", F.array().cast("array<string>")).alias("providers"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
        F.coalesce("services", F.lit(0)).cast("bigint").alias("services"),
        "first_date",
        "last_date",
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        "total_cost",
        "date_column",
        "cost_column",
    )


def export_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per export: layout, providers, kept and rejected rows, span, cost."""
    normalised, _ = _normalised_all(spark, base_dir)
    return _profile(
        exports.canonical_rows(normalised),
        _reject_counts(_rejects(normalised)),
        export_column_mapping(spark, base_dir),
    )


def ingest_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical daily billing from the four raw exports, with quarantine and profile.

    Writes three tables under the job's storage folder: the canonical rows,
    the rejected rows with their reason, and the per-export profile. An export
    whose every row is rejected fails the job before anything is written.
    """
    normalised = _with_reasons(spark, base_dir)
    canonical = exports.canonical_rows(normalised.drop("reason"))
    rejected = normalised.where(F.col("reason").isNotNull())
    folder = job_folder(spark, "ingest_exports", base_dir)
    path = storage.write_snapshot(canonical, f"{folder}/canonical")
    storage.write_snapshot(rejected, f"{folder}/quarantine")
    storage.write_snapshot(_profile(canonical, _reject_counts(rejected), export_column_mapping(spark, base_dir)), f"{folder}/profile")
    normalised.unpersist()
    return spark.read.parquet(path)


def export_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billing written out in vendor export layouts as CSV, then ingested back.

    Canonical billed rows of billing_lines (summed over accounts) are written
    once in the generic layout and, for Azure rows, in the Azure layout; the
    CSV files are read back as text, recognised by header, normalised and
    summed. The result must equal the rows written, value for value.
    """
    from spendscope.operators import servicedays
    from spendscope.sources import files

    canonical = (
        servicedays.collapse_line_items(read_table(spark, base_dir, "billing_lines"))
        .groupBy("date", "provider", "service", "region")
        .agg(F.sum("cost").cast("decimal(38,10)").alias("cost"))
    )
    folder = storage.new_folder(job_folder(spark, "export_layout", base_dir), "csv")
    files.write_csv(files.to_export_layout(canonical, "generic"), f"{folder}/generic")
    files.write_csv(files.to_export_layout(canonical.where(F.col("provider") == "Azure"), "azure"), f"{folder}/azure")
    parts = []
    for mapping, raw in files.read_export_csv(spark, [f"{folder}/generic/*.csv", f"{folder}/azure/*.csv"]):
        parts.append(exports.canonical_rows(exports.normalize_export(raw, f"{mapping.format}_layout", mapping)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
