"""Reference SQL (DuckDB dialect) for the detector-output jobs, used as independent checks."""

from spendscope.plans.billing_sql import DAILY, DRIVERS, _r

_TIERS = "('low', 'medium', 'high', 'critical')"

RULE_SCORE_SQL = f"""WITH readings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY arrival_ts) AS rn FROM spend_readings)
  WHERE rn = 1),
s AS (
  SELECT *, CASE WHEN z_score IS NULL THEN 0.0 ELSE least(1.0, abs(z_score) / 20.0) END AS i,
    rolling_mean_7d + 2.5 * rolling_std_7d AS u
  FROM readings),
t AS (
  SELECT *, CASE WHEN total_cost > u THEN least(1.0, (total_cost - u) / (u + 1e-9)) ELSE 0.0 END AS a FROM s),
e AS (SELECT *, {_r('0.45 * i + 0.55 * a', 4)} AS ensemble_score FROM t),
f AS (SELECT *, ensemble_score >= 0.6 OR (i >= 0.5 AND coalesce(total_cost > u, false)) AS is_anomaly FROM e)
SELECT reading_id, account_id, provider, reading_date, {_r('i', 4)} AS if_score, {_r('u', 2)} AS upper_bound,
  {_r('a', 4)} AS arima_score, ensemble_score,
  {_r('100 * (total_cost - rolling_mean_7d) / (rolling_mean_7d + 1e-9)', 1)} AS pct_above_mean, is_anomaly,
  CASE WHEN NOT is_anomaly THEN 'NONE' WHEN ensemble_score >= 0.9 THEN 'CRITICAL' WHEN ensemble_score >= 0.75 THEN 'HIGH'
       WHEN ensemble_score >= 0.6 THEN 'MEDIUM' WHEN ensemble_score >= 0.4 THEN 'LOW' ELSE 'NONE' END AS severity
FROM f"""

RESIDUALS = """
residuals AS (
  SELECT *, total_cost - arima_forecast AS residual,
    stddev_pop(total_cost - arima_forecast) OVER (PARTITION BY account_id, provider) AS sigma
  FROM prediction_feed WHERE arima_forecast IS NOT NULL),
scored AS (
  SELECT *, CASE WHEN abs(residual) > 2.5 * (sigma + 1e-9) THEN 1 ELSE 0 END AS arima_prediction,
    least(1.0, abs(residual) / (4 * (sigma + 1e-9))) AS arima_score
  FROM residuals),
blended AS (
  SELECT *, ensemble_score AS if_score, ensemble_prediction AS if_prediction,
    0.45 * coalesce(ensemble_score, 0) + 0.55 * coalesce(arima_score, 0) AS blended_score
  FROM scored),
blend AS (
  SELECT *, CASE WHEN blended_score >= 0.6 OR (if_prediction = 1 AND arima_prediction = 1) THEN 1 ELSE 0 END AS flagged,
    CASE WHEN blended_score >= 0.9 THEN 'critical' WHEN blended_score >= 0.75 THEN 'high'
         WHEN blended_score >= 0.6 THEN 'medium' WHEN blended_score >= 0.4 THEN 'low' ELSE 'none' END AS severity
  FROM blended)"""

RESIDUAL_SCORE_SQL = f"""WITH {RESIDUALS}
SELECT prediction_id, account_id, provider, date, residual, sigma, arima_prediction, arima_score FROM scored"""

BLEND_DETECTOR_SCORES_SQL = f"""WITH {RESIDUALS}
SELECT prediction_id, if_score, arima_score, blended_score, flagged, severity FROM blend"""

COOLDOWN = f"""
cands AS (
  SELECT *, alert_severity AS severity,
    row_number() OVER (PARTITION BY account_id, provider, alert_severity ORDER BY emitted_at, prediction_id) AS rn
  FROM prediction_feed WHERE ensemble_prediction = 1 AND alert_severity IN {_TIERS}),
walk AS (
  SELECT account_id, provider, severity, rn, prediction_id, emitted_at AS last_fired, false AS suppressed
  FROM cands WHERE rn = 1
  UNION ALL
  SELECT c.account_id, c.provider, c.severity, c.rn, c.prediction_id,
    CASE WHEN c.emitted_at - w.last_fired < INTERVAL 4 HOUR THEN w.last_fired ELSE c.emitted_at END,
    c.emitted_at - w.last_fired < INTERVAL 4 HOUR
  FROM walk w JOIN cands c
    ON c.account_id = w.account_id AND c.provider = w.provider AND c.severity = w.severity AND c.rn = w.rn + 1),
alerts AS (
  SELECT c.prediction_id,
    concat_ws('_', CAST(c.account_id AS VARCHAR), c.provider, strftime(c.date, '%Y-%m-%d'), c.severity) AS id,
    c.emitted_at AS timestamp, c.account_id, c.provider, c.date, c.severity,
    {_r('c.ensemble_score', 4)} AS ensemble_score, {_r('c.total_cost', 2)} AS actual_cost,
    {_r('coalesce(c.arima_forecast, 0.6 * c.total_cost)', 2)} AS forecast_cost,
    {_r('100 * (c.total_cost - coalesce(c.arima_forecast, 0.6 * c.total_cost)) / (coalesce(c.arima_forecast, 0.6 * c.total_cost) + 1e-9)', 1)} AS pct_above_forecast,
    w.suppressed, c.emitted_at
  FROM cands c JOIN walk w USING (prediction_id))"""

ALERT_COOLDOWN_SQL = f"""WITH RECURSIVE {COOLDOWN}
SELECT prediction_id, account_id, provider, severity, emitted_at, suppressed FROM alerts"""

ALERT_RUN_SQL = f"""WITH RECURSIVE {COOLDOWN}
SELECT prediction_id, id, timestamp, account_id, provider, date, severity, ensemble_score, actual_cost,
  forecast_cost, pct_above_forecast, suppressed FROM alerts"""

SEVERITY_SHARE_SQL = f"""WITH RECURSIVE {COOLDOWN},
c AS (SELECT severity, count(*) AS alerts FROM alerts GROUP BY severity)
SELECT severity, alerts, CAST({_r('100.0 * alerts / sum(alerts) OVER ()', 0)} AS INTEGER) AS pct,
  CAST(CASE severity WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3 WHEN 'low' THEN 4 END AS INTEGER) AS rank
FROM c"""

TOP_ALERTS_SQL = f"""WITH RECURSIVE {COOLDOWN}
SELECT prediction_id, id, date, account_id, provider, severity, ensemble_score, actual_cost, forecast_cost,
  pct_above_forecast, suppressed
FROM alerts ORDER BY ensemble_score DESC, date, account_id, prediction_id LIMIT 20"""

ROUTE_ALERTS_SQL = f"""WITH RECURSIVE {COOLDOWN},
ranks AS (SELECT * FROM (VALUES ('none', 0), ('low', 1), ('medium', 2), ('high', 3), ('critical', 4)) t(sev, r))
SELECT a.prediction_id, a.id, p.channel, a.severity, a.account_id, a.provider, a.date
FROM alerts a
JOIN (SELECT DISTINCT channel, coalesce(r.r, 0) AS min_rank FROM alert_policies
      LEFT JOIN ranks r ON r.sev = min_severity WHERE policy = 'default' AND enabled) p
  ON coalesce((SELECT r FROM ranks WHERE sev = a.severity), 0) >= p.min_rank
WHERE NOT a.suppressed"""

TOP_ANOMALIES_SQL = """SELECT prediction_id, date, account_id, provider, total_cost, ensemble_score,
  coalesce(alert_severity, 'none') AS alert_severity, coalesce(arima_forecast, 0.0) AS arima_forecast
FROM prediction_feed WHERE ensemble_prediction = 1
ORDER BY ensemble_score DESC, date, account_id, prediction_id LIMIT 50"""

LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, provider, date
                                 ORDER BY emitted_at DESC, prediction_id DESC) AS rn
    FROM prediction_feed) WHERE rn = 1)"""


def _metrics(pairs: str, group: str) -> str:
    return f"""
conf AS (
  SELECT {group}, count(*) FILTER (WHERE flag = 1 AND label) AS tp, count(*) FILTER (WHERE flag = 1 AND NOT label) AS fp,
    count(*) FILTER (WHERE flag <> 1 AND NOT label) AS tn, count(*) FILTER (WHERE flag <> 1 AND label) AS fn
  FROM {pairs} GROUP BY {group}),
rates AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r
  FROM conf),
per_score AS (
  SELECT {group}, score, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
  FROM {pairs} GROUP BY {group}, score),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {group} ORDER BY score
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score),
auc AS (
  SELECT {group}, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
    THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) ELSE 0.0 END AS auc
  FROM cum GROUP BY {group})
SELECT {group}, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
  {_r('p', 4)} AS precision, {_r('r', 4)} AS recall,
  {_r('CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END', 4)} AS f1,
  {_r('fp / (fp + tn + 1e-9)', 4)} AS fp_rate, {_r('fn / (fn + tp + 1e-9)', 4)} AS fn_rate,
  {_r('auc', 4)} AS auc
FROM rates JOIN auc USING ({group})"""


DETECTION_METRICS_SQL = f"""WITH {DAILY}, {LATEST},
base AS (
  SELECT l.provider, d.has_anomaly AS label, l.ensemble_prediction AS flag, l.ensemble_score AS score
  FROM latest l JOIN daily d USING (account_id, provider, date)),
pairs AS (SELECT * FROM base UNION ALL SELECT 'ALL' AS provider, label, flag, score FROM base),
{_metrics('pairs', 'provider')}"""

APPROX_ROC_AUC_SQL = f"""WITH {DAILY}, {LATEST},
base AS (
  SELECT l.provider, d.has_anomaly AS label, l.ensemble_score AS score
  FROM latest l JOIN daily d USING (account_id, provider, date)),
pairs AS (SELECT * FROM base UNION ALL SELECT 'ALL' AS provider, label, score FROM base),
per_score AS (
  SELECT provider, score, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
  FROM pairs GROUP BY provider, score),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY provider ORDER BY score
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score)
SELECT provider, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) ELSE 0.0 END AS auc
FROM cum GROUP BY provider"""

COMPARE_MODELS_SQL = f"""WITH {DAILY}, {LATEST}, {RESIDUALS},
joined AS (
  SELECT b.*, d.has_anomaly AS label FROM blend b
  JOIN latest l USING (prediction_id) JOIN daily d ON d.account_id = b.account_id AND d.provider = b.provider
    AND d.date = b.date),
pairs AS (
  SELECT 'forest' AS model, label, coalesce(if_prediction, 0) AS flag, coalesce(if_score, 0.0) AS score FROM joined
  UNION ALL SELECT 'forecast', label, coalesce(arima_prediction, 0), coalesce(arima_score, 0.0) FROM joined
  UNION ALL SELECT 'ensemble', label, coalesce(flagged, 0), coalesce(blended_score, 0.0) FROM joined),
{_metrics('pairs', 'model')}"""

TUNE_ENSEMBLE_SQL = f"""WITH {DAILY}, {LATEST}, {RESIDUALS},
pairs AS (
  SELECT d.has_anomaly AS label, coalesce(b.if_score, 0) AS i, coalesce(b.arima_score, 0) AS a FROM blend b
  JOIN latest l USING (prediction_id) JOIN daily d ON d.account_id = b.account_id AND d.provider = b.provider
    AND d.date = b.date),
weighted AS (
  SELECT w, label, floor((CAST(w AS DOUBLE) / 10 * i + (1 - CAST(w AS DOUBLE) / 10) * a) * 1e6 + 0.5) AS score
  FROM pairs, range(11) s(w)),
conf AS (
  SELECT w, t, count(*) FILTER (WHERE score >= 50000 * t AND label) AS tp, count(*) FILTER (WHERE score >= 50000 * t AND NOT label) AS fp,
    count(*) FILTER (WHERE score < 50000 * t AND NOT label) AS tn, count(*) FILTER (WHERE score < 50000 * t AND label) AS fn
  FROM weighted, range(1, 20) s(t) GROUP BY w, t),
rates AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r
  FROM conf),
rounded AS (
  SELECT *, {_r('p', 4)} AS precision, {_r('r', 4)} AS recall, {_r('CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END', 4)} AS f1
  FROM rates)
SELECT CAST(w / 10.0 AS DECIMAL(3,2)) AS if_weight, CAST(t / 20.0 AS DECIMAL(3,2)) AS threshold, tp, fp, tn, fn, precision, recall, f1,
  row_number() OVER (ORDER BY f1 DESC, precision DESC, t DESC, w) = 1 AS best
FROM rounded"""

ACTUAL_VS_FORECAST_SQL = f"""WITH {DAILY}, {LATEST}
SELECT d.account_id, d.provider, d.date, d.total_cost, l.arima_forecast AS forecast,
  CASE WHEN l.arima_forecast IS NOT NULL THEN greatest(0.0, 0.85 * l.arima_forecast) END AS lower_band, 1.15 * l.arima_forecast AS upper_band,
  d.has_anomaly, l.ensemble_prediction = 1 AS detected
FROM daily d LEFT JOIN latest l USING (account_id, provider, date)"""

INCIDENT_REVIEW_SQL = f"""WITH {DAILY}, {LATEST},
days AS (
  SELECT incident_id, account_id AS acct, provider,
    CAST(unnest(generate_series(start_date, start_date + (duration_days - 1) * INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE)
      AS date
  FROM incidents)
SELECT i.incident_id, d.account_id, d.provider, d.date, d.total_cost, l.arima_forecast AS forecast,
  0.85 * l.arima_forecast AS band_low, 1.15 * l.arima_forecast AS band_high,
  l.ensemble_prediction = 1 AS detected, l.alert_severity AS severity, d.has_anomaly
FROM days i JOIN daily d ON d.provider = i.provider AND d.date = i.date AND (i.acct IS NULL OR d.account_id = i.acct)
LEFT JOIN latest l ON l.account_id = d.account_id AND l.provider = d.provider AND l.date = d.date"""

RANKED = f"""
flagged AS (
  SELECT account_id, provider, date, ensemble_score, total_cost AS actual_cost, arima_forecast AS forecast_cost,
    {_r('total_cost - arima_forecast', 2)} AS excess_usd,
    {_r('100 * (total_cost - arima_forecast) / (arima_forecast + 1e-9)', 1)} AS pct_above_forecast
  FROM latest WHERE ensemble_prediction = 1)"""

DRIVER_SUMMARY_SQL = f"""WITH {DRIVERS}, {LATEST}, {RANKED},
phrases AS (
  SELECT account_id, provider, date, rank,
    service || ' (' || region || ') +$' || format('{{:,}}', CAST(floor(excess_usd + 0.5) AS BIGINT)) || ' [' ||
    CASE WHEN floor(pct_above_baseline + 0.5) >= 0 THEN '+' ELSE '' END ||
    CAST(CAST(floor(pct_above_baseline + 0.5) AS HUGEINT) AS VARCHAR) || '% vs baseline, ' ||
    CAST(CAST(floor(share_of_excess_pct + 0.5) AS HUGEINT) AS VARCHAR) || '% of excess]' AS phrase
  FROM drivers),
joined AS (
  SELECT f.account_id, f.provider, f.date, string_agg(p.phrase, ' · ' ORDER BY p.rank) AS parts
  FROM flagged f LEFT JOIN phrases p USING (account_id, provider, date)
  GROUP BY f.account_id, f.provider, f.date)
SELECT account_id, provider, date,
  CASE WHEN parts IS NULL THEN 'Root cause: no single service stands out above baseline.'
       ELSE 'Top drivers: ' || parts END AS summary
FROM joined"""

APPEND_ALERT_LOG_SQL = f"""WITH RECURSIVE {COOLDOWN},
arrived AS (SELECT a.*, p.arrival_ts FROM alerts a JOIN prediction_feed p USING (prediction_id)),
firsts AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_ts, prediction_id) AS k FROM arrived)
SELECT id, prediction_id, account_id, provider, date, severity, suppressed, arrival_ts AS logged_at
FROM firsts WHERE k = 1"""

_ROOT_CAUSE_STRUCT = """{'rank': rank, 'service': service, 'region': region, 'actual_cost': actual_cost,
  'baseline_cost': baseline_cost, 'excess_usd': excess_usd, 'pct_above_baseline': pct_above_baseline,
  'z_score': z_score, 'share_of_excess_pct': share_of_excess_pct}"""

GENERATE_ALERTS_SQL = f"""WITH {DRIVERS},
ranks AS (SELECT * FROM (VALUES ('none', 0), ('low', 1), ('medium', 2), ('high', 3), ('critical', 4)) t(sev, r)),
cands AS (
  SELECT p.* FROM prediction_feed p LEFT JOIN ranks k ON k.sev = p.alert_severity
  WHERE p.ensemble_prediction = 1 AND coalesce(k.r, 0) >= 1),
nested AS (
  SELECT account_id, provider, date, list({_ROOT_CAUSE_STRUCT} ORDER BY rank) AS root_causes
  FROM drivers GROUP BY account_id, provider, date)
SELECT c.prediction_id,
  concat_ws('_', CAST(c.account_id AS VARCHAR), c.provider, strftime(c.date, '%Y-%m-%d'), c.alert_severity) AS id,
  c.account_id, c.provider, c.date, c.alert_severity AS severity, {_r('c.ensemble_score', 4)} AS ensemble_score,
  {_r('c.total_cost', 2)} AS actual_cost, {_r('coalesce(c.arima_forecast, 0.6 * c.total_cost)', 2)} AS forecast_cost,
  {_r('100 * (c.total_cost - coalesce(c.arima_forecast, 0.6 * c.total_cost)) / (coalesce(c.arima_forecast, 0.6 * c.total_cost) + 1e-9)', 1)} AS pct_above_forecast,
  coalesce(n.root_causes, []) AS root_causes
FROM cands c LEFT JOIN nested n USING (account_id, provider, date)"""

RANKED_FINDINGS_SQL = f"""WITH {DRIVERS}, {LATEST}, {RANKED},
nested AS (
  SELECT account_id, provider, date,
    list({{'rank': rank, 'service': service, 'region': region, 'excess_usd': excess_usd,
           'share_of_excess_pct': share_of_excess_pct}} ORDER BY rank) AS drivers
  FROM drivers GROUP BY account_id, provider, date)
SELECT f.account_id, f.provider, f.date, f.ensemble_score, f.actual_cost, f.forecast_cost, f.excess_usd,
  f.pct_above_forecast, coalesce(n.drivers, []) AS drivers
FROM flagged f LEFT JOIN nested n USING (account_id, provider, date)"""

ALERT_SUMMARY_SQL = f"""WITH RECURSIVE {COOLDOWN},
sev AS (SELECT severity, CAST(count(*) AS BIGINT) AS n FROM alerts GROUP BY severity),
prov AS (SELECT provider, CAST(count(*) AS BIGINT) AS n FROM alerts GROUP BY provider)
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE suppressed) AS BIGINT) AS suppressed,
  CAST(count(*) FILTER (WHERE NOT suppressed) AS BIGINT) AS active,
  (SELECT map_from_entries(list((severity, n) ORDER BY severity)) FROM sev) AS by_severity,
  (SELECT map_from_entries(list((provider, n) ORDER BY provider)) FROM prov) AS by_provider,
  {_r('avg(pct_above_forecast)', 1)} AS mean_pct_above, {_r('max(pct_above_forecast)', 1)} AS max_pct_above,
  {_r('avg(ensemble_score)', 4)} AS mean_score
FROM alerts"""
