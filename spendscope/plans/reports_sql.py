"""Reference SQL (DuckDB dialect) for the report, profile and storage jobs."""

from spendscope.plans.billing_sql import CLEAN_DAYS, CURRENT_LINES, DAILY, SERVICE_DAYS, _r, _split

MONTHLY = DAILY + """,
monthly AS (
  SELECT strftime(date, '%Y-%m') AS month, provider, sum(total_cost) AS total_cost,
    count(*) FILTER (WHERE has_anomaly) AS anomaly_days
  FROM daily GROUP BY ALL),
pivoted AS (
  SELECT month,
    coalesce(sum(total_cost) FILTER (WHERE provider = 'AWS'), 0.0) AS "AWS",
    coalesce(sum(total_cost) FILTER (WHERE provider = 'Azure'), 0.0) AS "Azure",
    coalesce(sum(total_cost) FILTER (WHERE provider = 'GCP'), 0.0) AS "GCP"
  FROM monthly GROUP BY month)"""

MONTHLY_SPEND_SQL = f"""WITH {MONTHLY}
SELECT month, provider, total_cost, anomaly_days FROM monthly"""

MONTHLY_SPEND_PIVOT_SQL = f"""WITH {MONTHLY}
SELECT month, "AWS", "Azure", "GCP", "AWS" + "Azure" + "GCP" AS total FROM pivoted"""

RECENT_MONTHS_SQL = f"""WITH {MONTHLY}
SELECT month, "AWS", "Azure", "GCP", "AWS" + "Azure" + "GCP" AS total FROM pivoted ORDER BY month DESC LIMIT 6"""

ANOMALY_HEATMAP_SQL = f"""WITH {SERVICE_DAYS},
lab AS (SELECT provider, strftime(date, '%Y-%m') AS month FROM service_days WHERE is_anomaly),
grid AS (SELECT p.provider, m.month FROM (SELECT DISTINCT provider FROM lab) p, (SELECT DISTINCT month FROM lab) m)
SELECT g.provider, g.month, count(l.provider) AS labelled_rows
FROM grid g LEFT JOIN lab l ON l.provider = g.provider AND l.month = g.month
GROUP BY g.provider, g.month"""

ANOMALY_TYPE_SHARE_SQL = f"""WITH {CURRENT_LINES},
c AS (SELECT anomaly_type, count(*) AS rows FROM current_lines WHERE is_anomaly AND anomaly_type IS NOT NULL
      GROUP BY anomaly_type)
SELECT anomaly_type, rows, {_r('100.0 * rows / sum(rows) OVER ()', 1)} AS pct FROM c"""

COST_DISTRIBUTION_SQL = f"""WITH {CLEAN_DAYS},
q AS (
  SELECT provider, count(cost) AS n, quantile_cont(cost, 0.25) AS q1, quantile_cont(cost, 0.5) AS median,
    quantile_cont(cost, 0.75) AS q3
  FROM clean_days WHERE cost IS NOT NULL GROUP BY provider),
w AS (
  SELECT q.provider, min(c.cost) FILTER (WHERE c.cost >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
    max(c.cost) FILTER (WHERE c.cost <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM q JOIN clean_days c ON c.provider = q.provider AND c.cost IS NOT NULL GROUP BY q.provider)
SELECT q.provider, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr, w.whisker_low, w.whisker_high,
  (SELECT count(*) FROM clean_days c WHERE c.provider = q.provider AND c.cost IS NOT NULL
     AND (c.cost < w.whisker_low OR c.cost > w.whisker_high)) AS outliers
FROM q JOIN w USING (provider)"""

DATASET_PROFILE_SQL = f"""WITH {SERVICE_DAYS}, {_split(0.70, 0.85)}
SELECT count(*) AS records, count(DISTINCT account_id) AS accounts, list_sort(list_distinct(list(provider))) AS providers,
  min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days,
  count(*) FILTER (WHERE is_anomaly) AS anomalies,
  {_r('100.0 * count(*) FILTER (WHERE is_anomaly) / count(*)', 2)} AS anomaly_rate_pct,
  CAST(sum(cost) AS DECIMAL(38,10)) AS total_cost,
  (SELECT count(*) FROM split WHERE split = 'train') AS train_days,
  (SELECT count(*) FROM split WHERE split = 'val') AS val_days,
  (SELECT count(*) FROM split WHERE split = 'test') AS test_days
FROM service_days"""

ARRIVAL_LAG_PROFILE_SQL = """WITH t AS (
  SELECT CAST(date_diff('day', CAST(usage_start AS DATE), CAST(ingested_at AS DATE)) AS INTEGER) AS lag_days,
    ingested_at > min(ingested_at) OVER (PARTITION BY line_id) AS restated
  FROM billing_lines),
g AS (SELECT lag_days, count(*) AS rows, count(*) FILTER (WHERE restated) AS restated FROM t GROUP BY lag_days)
SELECT lag_days, rows, sum(rows) OVER (ORDER BY lag_days) / sum(rows) OVER () AS cumulative_share, restated FROM g"""

VALIDATE_BILLING_LINES_SQL = """WITH v AS (
  SELECT line_id, ingested_at, count(*) AS n FROM billing_lines GROUP BY line_id, ingested_at),
l AS (SELECT line_id, count(*) AS versions, sum(n) AS n FROM v GROUP BY line_id)
SELECT 'repeated' AS "check", CAST((SELECT sum(n) - sum(versions) FROM l) AS BIGINT) AS rows
UNION ALL SELECT 'superseded', CAST((SELECT sum(versions - 1) FROM l) AS BIGINT)
UNION ALL SELECT 'null_cost', (SELECT count(*) FROM billing_lines WHERE cost IS NULL)
UNION ALL SELECT 'negative_cost', (SELECT count(*) FROM billing_lines WHERE cost < 0)
UNION ALL SELECT 'missing_region', (SELECT count(*) FROM billing_lines
  WHERE region IS NULL OR regexp_replace(region, '^\\s+|\\s+$', '', 'g') = '')"""

WRITE_BY_PROVIDER_SQL = f"""WITH {CURRENT_LINES}
SELECT account_id, CAST(usage_start AS DATE) AS date, provider, service,
  CASE WHEN regexp_replace(region, '^\\s+|\\s+$', '', 'g') IS NULL
            OR regexp_replace(region, '^\\s+|\\s+$', '', 'g') = '' THEN 'unknown'
       ELSE regexp_replace(region, '^\\s+|\\s+$', '', 'g') END AS region,
  CAST(sum(cost) AS DECIMAL(38,10)) AS cost
FROM current_lines WHERE cost IS NOT NULL AND cost >= 0
GROUP BY ALL"""

UPSERT_LINE_ITEMS_SQL = f"""WITH {CURRENT_LINES}
SELECT line_id, usage_start, usage_end, ingested_at, account_id, provider, service, region, usage_type, resource_id,
  cost, currency, tags, is_anomaly, anomaly_type, anomaly_severity
FROM current_lines"""

TYPED_CLEAN_DAYS = CLEAN_DAYS + """,
line_types AS (
  SELECT account_id, provider, service, CAST(usage_start AS DATE) AS date,
    first(anomaly_type ORDER BY CASE anomaly_severity WHEN 'critical' THEN 3 WHEN 'high' THEN 2
                                                       WHEN 'medium' THEN 1 ELSE 0 END DESC, anomaly_type)
      FILTER (WHERE is_anomaly AND anomaly_type IS NOT NULL) AS anomaly_type
  FROM current_lines GROUP BY ALL),
typed AS (SELECT c.*, t.anomaly_type FROM clean_days c LEFT JOIN line_types t USING (account_id, provider, service, date))"""

OVERLAY_INCIDENTS_SQL = f"""WITH {TYPED_CLEAN_DAYS},
hits AS (
  SELECT t.account_id, t.provider, t.service, t.date, i.incident_id, i.start_date, i.multiplier,
    i.anomaly_type AS itype, i.multiplier / (1 + 0.4 * date_diff('day', i.start_date, t.date)) AS factor
  FROM typed t JOIN incidents i ON i.provider = t.provider AND i.service = t.service
    AND (i.account_id IS NULL OR i.account_id = t.account_id)
    AND date_diff('day', i.start_date, t.date) BETWEEN 0 AND i.duration_days - 1),
eff AS (
  SELECT account_id, provider, service, date, product(factor) AS factor,
    first(multiplier ORDER BY start_date DESC, incident_id DESC) AS mult
  FROM hits GROUP BY ALL)
SELECT t.account_id, t.provider, t.service, t.date,
  CASE WHEN e.factor IS NULL THEN t.cost ELSE t.cost * e.factor END AS cost,
  CASE WHEN e.factor IS NULL THEN t.is_anomaly ELSE true END AS is_anomaly,
  CASE WHEN e.factor IS NULL THEN t.anomaly_type ELSE
    (SELECT first(h.itype ORDER BY h.start_date DESC, h.incident_id DESC) FROM hits h
     WHERE h.account_id = t.account_id AND h.provider = t.provider AND h.service = t.service AND h.date = t.date) END
    AS anomaly_type,
  CASE WHEN e.factor IS NULL THEN t.anomaly_severity WHEN e.mult > 8 THEN 'critical' WHEN e.mult > 4 THEN 'high'
       ELSE 'medium' END AS anomaly_severity
FROM typed t LEFT JOIN eff e USING (account_id, provider, service, date)"""

OVERLAY_SURGE_SQL = f"""WITH {TYPED_CLEAN_DAYS},
s AS (SELECT *, date_diff('day', (SELECT max(date) FROM typed) - INTERVAL 14 DAY, date) AS d FROM typed),
h AS (SELECT *, service IN ('Compute Instances', 'Virtual Machines Plus', 'Cloud VMs') AND d BETWEEN 0 AND 2 AS hit FROM s)
SELECT account_id, provider, service, date,
  CASE WHEN hit THEN cost * [5.2, 4.1, 2.3][d + 1] ELSE cost END AS cost,
  CASE WHEN hit THEN true ELSE is_anomaly END AS is_anomaly,
  CASE WHEN hit THEN 'simulated_traffic_surge' ELSE anomaly_type END AS anomaly_type,
  CASE WHEN hit THEN 'critical' ELSE anomaly_severity END AS anomaly_severity
FROM h"""
