"""Export ingestion: layout recognition and reference SQL over the raw exports."""

import pytest
from pyspark.sql import functions as F

from spendscope.plans import exports as jobs
from spendscope.plans import exports_sql
from spendscope.sources.exports import detect_layout
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    ("normalize_export", jobs.normalize_export, exports_sql.NORMALIZE_EXPORT_SQL),
    ("reject_invalid_rows", jobs.reject_invalid_rows, exports_sql.REJECT_INVALID_ROWS_SQL),
    ("ingest_exports", jobs.ingest_exports, exports_sql.INGEST_EXPORTS_SQL),
    ("export_profile", jobs.export_profile, exports_sql.EXPORT_PROFILE_SQL),
    ("export_layout", jobs.export_layout, exports_sql.EXPORT_LAYOUT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duckdb_result(base, sql))


def test_layouts_of_known_header_sets():
    azure = detect_layout(["UsageDateTime", "MeterCategory", "PreTaxCost", "ResourceLocation"])
    assert azure.format == "azure_cost"
    assert azure.headers["date"] == "UsageDateTime" and azure.headers["cost"] == "PreTaxCost"
    generic = detect_layout(["date", "Cloud Vendor", "Product Name", "Location", "Cost Amount"])
    assert generic.format == "generic"
    assert generic.headers == {
        "date": "date",
        "service": "Product Name",
        "cost": "Cost Amount",
        "region": "Location",
        "provider": "Cloud Vendor",
    }
    cur = detect_layout(["lineItem/UsageStartDate", "product/ProductName", "lineItem/UnblendedCost"])
    assert cur.format == "aws_cur" and cur.headers["region"] is None and cur.provider_constant == "AWS"
    explorer = detect_layout(["Start", "Service", "UnblendedCost", "Region"])
    assert explorer.format == "aws_cost_explorer" and explorer.headers["date"] == "Start"


def test_keyword_matching_takes_leftmost_header_of_first_keyword():
    # A cost-centre code left of the amount is picked for cost, as documented.
    m = detect_layout(["day", "CostCenter", "Amount", "svc"])
    assert m.headers["cost"] == "CostCenter"
    pinned = detect_layout(["day", "CostCenter", "Amount", "svc"], overrides={"cost": "Amount"})
    assert pinned.headers["cost"] == "Amount"


def test_export_column_mapping_rows(spark, small_dir):
    rows = {(r.source, r.field): (r.format, r.header) for r in jobs.export_column_mapping(spark, small_dir).collect()}
    assert rows[("cur_export", "provider")] == ("aws_cur", None)
    assert rows[("generic_export", "provider")] == ("generic", "cloud_vendor")
    assert rows[("generic_export", "cost")] == ("generic", "cost_amount")
    assert rows[("azure_export", "region")] == ("azure_cost", "ResourceLocation")
    assert len(rows) == 20


def test_dirty_azure_export(spark):
    # A small made-up export with padded names, a credit, a bad row and an empty region.
    raw = spark.createDataFrame(
        [
            ("2024-01-01 03:00:00", " Storage ", "10.5", "East US"),
            ("2024-01-01 09:00:00", "Storage", "4.5", "East US"),
            ("2024-01-02 00:00:00", "Compute", "0", ""),
            ("2024-01-02 00:00:00", "Compute", "-3", "East US"),
            ("bad", "Compute", "bad", "East US"),
        ],
        "UsageDateTime string, MeterCategory string, PreTaxCost string, ResourceLocation string",
    )
    from spendscope.sources import exports

    norm = exports.normalize_export(raw, "upload")
    rows = sorted((str(r.date), r.provider, r.service, r.region, float(r.cost)) for r in exports.canonical_rows(norm).collect())
    assert rows == [("2024-01-01", "Azure", "Storage", "East US", 15.0), ("2024-01-02", "Azure", "Compute", "unknown", 0.0)]
    reasons = sorted(r.reason for r in norm.withColumn("reason", exports.reject_reason(norm)).where("reason is not null").collect())
    assert reasons == ["negative_cost", "no_date"]


def test_billing_csv_and_json_round_trips(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from spendscope.plans import billing
    from spendscope.sources import files

    canon = billing.collapse_line_items(spark, small_dir).select(
        "date", "provider", "service", "region", F.col("cost").cast("decimal(28,10)").alias("cost")
    )
    files.write_csv(canon, str(tmp_path / "billing"))
    back = files.read_billing_csv(spark, str(tmp_path / "billing"))
    assert back.schema == files.CANONICAL_SCHEMA
    assert back.exceptAll(canon).count() == 0 and canon.exceptAll(back).count() == 0
    files.write_json(canon, str(tmp_path / "saved"))
    files.write_json(canon.limit(3), str(tmp_path / "saved"), append=True)
    again = files.read_results(spark, str(tmp_path / "saved"), files.CANONICAL_SCHEMA)
    assert again.count() == canon.count() + 3


def test_ingest_fails_when_an_export_keeps_no_row(spark, small_dir, tmp_path):
    import shutil

    from spendscope.plans import exports as jobs

    # Made-up copy of the small tables where every Azure row has an unusable cost.
    for name in ["cur_export", "gcp_export", "generic_export"]:
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    azure = spark.read.parquet(f"{small_dir}/azure_export.parquet").withColumn("PreTaxCost", F.lit("n/a"))
    azure.toPandas().to_parquet(tmp_path / "azure_export.parquet")
    with pytest.raises(jobs.EmptyExport):
        jobs.ingest_exports(spark, str(tmp_path))
