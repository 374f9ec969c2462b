"""Reference SQL (DuckDB dialect) for export ingestion, with each export's headers written out."""

_ISO = r"^(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z| ?UTC)?$"
_US = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _strip(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _day(col: str) -> str:
    s = _strip(col)
    return (
        f"CASE WHEN regexp_matches({s}, '{_ISO}') "
        f"THEN CAST(try_strptime(regexp_extract({s}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_matches({s}, '{_US}') THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) END"
    )


def _dim(col: str) -> str:
    s = _strip(col)
    return f"CASE WHEN {s} IS NULL OR {s} = '' THEN 'unknown' ELSE {s} END"


def _money(col: str) -> str:
    return f"TRY_CAST({_strip(col)} AS DECIMAL(38,10))"


NORMALISED = f"""
norm AS (
  SELECT 'cur_export' AS source, {_day('line_item_usage_start_date')} AS date, 'AWS' AS provider,
    {_dim('product_product_name')} AS service, {_dim('product_region')} AS region,
    {_money('line_item_unblended_cost')} AS cost FROM cur_export
  UNION ALL
  SELECT 'azure_export', {_day('UsageDateTime')}, 'Azure', {_dim('MeterCategory')}, {_dim('ResourceLocation')},
    {_money('PreTaxCost')} FROM azure_export
  UNION ALL
  SELECT 'gcp_export', {_day('usage_start_time')}, 'GCP', {_dim('service_description')}, {_dim('location_region')},
    {_money('cost')} FROM gcp_export
  UNION ALL
  SELECT 'generic_export', {_day('usage_date')}, {_dim('cloud_vendor')}, {_dim('product_name')}, {_dim('location')},
    {_money('cost_amount')} FROM generic_export),
tagged AS (
  SELECT *, CASE WHEN date IS NULL THEN 'no_date' WHEN cost IS NULL THEN 'no_cost'
                 WHEN cost < 0 THEN 'negative_cost' END AS reason
  FROM norm),
canonical AS (
  SELECT source, date, provider, service, region, CAST(sum(cost) AS DECIMAL(38,10)) AS cost
  FROM tagged WHERE reason IS NULL GROUP BY source, date, provider, service, region)"""

NORMALIZE_EXPORT_SQL = f"""WITH {NORMALISED}
SELECT source, date, provider, service, region, cost FROM norm"""

REJECT_INVALID_ROWS_SQL = f"""WITH {NORMALISED}
SELECT source, reason, count(*) AS rows FROM tagged WHERE reason IS NOT NULL GROUP BY source, reason"""

INGEST_EXPORTS_SQL = f"""WITH {NORMALISED}
SELECT source, date, provider, service, region, cost FROM canonical"""

EXPORT_PROFILE_SQL = f"""WITH {NORMALISED},
layout AS (
  SELECT * FROM (VALUES
    ('cur_export', 'aws_cur', 'line_item_usage_start_date', 'line_item_unblended_cost'),
    ('azure_export', 'azure_cost', 'UsageDateTime', 'PreTaxCost'),
    ('gcp_export', 'gcp_billing', 'usage_start_time', 'cost'),
    ('generic_export', 'generic', 'usage_date', 'cost_amount')) t(source, format, date_column, cost_column)),
prof AS (
  SELECT source, list_sort(list_distinct(list(provider))) AS providers, count(*) AS rows,
    count(DISTINCT service) AS services, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT date) AS days, CAST(sum(cost) AS DECIMAL(38,10)) AS total_cost
  FROM canonical GROUP BY source),
rej AS (SELECT source, count(*) AS rejected_rows FROM tagged WHERE reason IS NOT NULL GROUP BY source)
SELECT l.source, l.format, p.providers, CAST(p.rows AS BIGINT) AS rows,
  CAST(coalesce(r.rejected_rows, 0) AS BIGINT) AS rejected_rows, CAST(p.services AS BIGINT) AS services,
  p.first_date, p.last_date, CAST(p.days AS BIGINT) AS days, p.total_cost, l.date_column, l.cost_column
FROM layout l JOIN prof p USING (source) LEFT JOIN rej r USING (source)"""

EXPORT_LAYOUT_SQL = """WITH current_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn FROM billing_lines)
  WHERE rn = 1),
canon AS (
  SELECT CAST(usage_start AS DATE) AS date, provider, service,
    CASE WHEN regexp_replace(region, '^\\s+|\\s+$', '', 'g') IS NULL
              OR regexp_replace(region, '^\\s+|\\s+$', '', 'g') = '' THEN 'unknown'
         ELSE regexp_replace(region, '^\\s+|\\s+$', '', 'g') END AS region,
    CAST(sum(cost) AS DECIMAL(38,10)) AS cost
  FROM current_lines WHERE cost IS NOT NULL AND cost >= 0 GROUP BY ALL)
SELECT 'generic_layout' AS source, date, provider, service, region, cost FROM canon
UNION ALL
SELECT 'azure_cost_layout', date, provider, service, region, cost FROM canon WHERE provider = 'Azure'"""
