"""Reference SQL (DuckDB dialect) for the billing jobs, used as independent checks.

Each constant is a complete query over the input tables registered as views
under their own names. The SQL is written separately from the DataFrame code,
row by row from each job's definition, so that agreement means something.
"""

# Building blocks ---------------------------------------------------------------

CURRENT_LINES = """
current_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
    FROM billing_lines) WHERE rn = 1)"""

SERVICE_DAYS = CURRENT_LINES + """,
line_days AS (
  SELECT account_id, provider, service, CAST(usage_start AS DATE) AS date,
    CASE WHEN regexp_replace(region, '^\\s+|\\s+$', '', 'g') IS NULL
              OR regexp_replace(region, '^\\s+|\\s+$', '', 'g') = '' THEN 'unknown'
         ELSE regexp_replace(region, '^\\s+|\\s+$', '', 'g') END AS region,
    cost, is_anomaly, anomaly_severity
  FROM current_lines),
region_days AS (
  SELECT account_id, provider, service, date, region,
    sum(cost) AS region_cost, count(*) AS lines, bool_or(is_anomaly) AS is_anomaly,
    max(CASE WHEN is_anomaly THEN CASE anomaly_severity WHEN 'medium' THEN 1 WHEN 'high' THEN 2
                                                         WHEN 'critical' THEN 3 END END) AS sev
  FROM line_days GROUP BY ALL),
service_days AS (
  SELECT account_id, provider, service, date,
    CAST(sum(region_cost) AS DECIMAL(38,10)) AS cost,
    coalesce(first(region ORDER BY region_cost DESC, region ASC) FILTER (WHERE region_cost IS NOT NULL),
             'unknown') AS region,
    CAST(sum(lines) AS BIGINT) AS lines,
    bool_or(is_anomaly) AS is_anomaly,
    CASE max(sev) WHEN 1 THEN 'medium' WHEN 2 THEN 'high' WHEN 3 THEN 'critical' END AS anomaly_severity
  FROM region_days GROUP BY account_id, provider, service, date)"""

CLEAN_DAYS = SERVICE_DAYS + """,
filled_days AS (
  SELECT *, cost IS NULL AS imputed,
    coalesce(
      last_value(CAST(cost AS DOUBLE) IGNORE NULLS) OVER (
        PARTITION BY account_id, provider, service ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      quantile_cont(CAST(cost AS DOUBLE), 0.5) OVER (PARTITION BY account_id, provider, service)) AS filled
  FROM service_days),
clean_days AS (
  SELECT account_id, provider, service, date, region, lines, is_anomaly, anomaly_severity, imputed,
    CASE WHEN filled < 0 THEN 0.0 ELSE filled END AS cost
  FROM filled_days)"""

DAILY_CTE = """
daily AS (
  SELECT account_id, provider, date,
    sum(cost) AS total_cost, count(*) AS service_count, max(cost) AS max_service_cost,
    stddev_samp(cost) AS cost_std, bool_or(is_anomaly) AS has_anomaly,
    count(*) FILTER (WHERE is_anomaly) AS anomaly_count
  FROM clean_days GROUP BY account_id, provider, date)"""

DAILY = CLEAN_DAYS + "," + DAILY_CTE


def _rolling(value: str, keys: str, k: int) -> str:
    frame = f"OVER (PARTITION BY {keys} ORDER BY date ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
    return (
        f"avg({value}) {frame} AS rolling_mean_{k}d, "
        f"CASE WHEN count({value}) {frame} >= 2 THEN stddev_samp({value}) {frame} "
        f"WHEN count({value}) {frame} = 1 THEN 0.0 END AS rolling_std_{k}d"
    )


BANDS_CTE = f"""
bands AS (
  SELECT *, rolling_mean_7d + 2 * rolling_std_7d AS upper_bound_2sigma,
    rolling_mean_7d - 2 * rolling_std_7d AS lower_bound_2sigma,
    (total_cost - rolling_mean_7d) / (rolling_std_7d + 1e-9) AS z_score
  FROM (SELECT *, {_rolling('total_cost', 'account_id, provider', 7)},
               {_rolling('total_cost', 'account_id, provider', 14)},
               {_rolling('total_cost', 'account_id, provider', 30)}
        FROM daily))"""

BANDS = DAILY + "," + BANDS_CTE

_TRAIL = "OVER (PARTITION BY account_id, provider, service ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)"

BASELINES = CLEAN_DAYS + f""",
baselines AS (
  SELECT *,
    CASE WHEN count(cost) {_TRAIL} >= 7 THEN avg(cost) {_TRAIL} END AS baseline_mean,
    CASE WHEN count(cost) {_TRAIL} >= 7 THEN stddev_samp(cost) {_TRAIL} END AS baseline_std
  FROM clean_days)"""


def _r(expr: str, places: int) -> str:
    """Half-up rounding, the same formula the DataFrame code uses."""
    scale = 10**places
    return f"(floor(CAST({expr} AS DOUBLE) * {scale} + 0.5) / {scale})"


DRIVERS = BASELINES + f""",
driver_rows AS (
  SELECT *, cost - baseline_mean AS excess,
    100 * (cost - baseline_mean) / (coalesce(sum(CASE WHEN cost - baseline_mean > 0 THEN cost - baseline_mean END)
        OVER (PARTITION BY account_id, provider, date), 0) + 1e-9) AS share
  FROM baselines WHERE baseline_mean IS NOT NULL AND cost IS NOT NULL),
ranked_drivers AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, provider, date ORDER BY excess DESC, service ASC) AS rnk
  FROM driver_rows WHERE excess > 0),
drivers AS (
  SELECT account_id, provider, date, CAST(rnk AS INTEGER) AS rank, service, region,
    {_r('cost', 2)} AS actual_cost, {_r('baseline_mean', 2)} AS baseline_cost,
    {_r('excess', 2)} AS excess_usd,
    {_r('100 * excess / (baseline_mean + 1e-9)', 1)} AS pct_above_baseline,
    {_r('excess / (baseline_std + 1e-9)', 1)} AS z_score,
    {_r('share', 1)} AS share_of_excess_pct
  FROM ranked_drivers WHERE rnk <= 3)"""


def _split(n_cut_a: float, n_cut_b: float) -> str:
    return f"""
dates AS (SELECT DISTINCT date FROM service_days WHERE date IS NOT NULL),
numbered AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS k, count(*) OVER () AS n FROM dates),
split AS (
  SELECT date, CASE WHEN k <= floor(n * {n_cut_a}) THEN 'train'
                    WHEN k <= floor(n * {n_cut_b}) THEN 'val' ELSE 'test' END AS split
  FROM numbered)"""


# Queries -----------------------------------------------------------------------

LABELLED_SERVICE_DAYS_SQL = f"""WITH {SERVICE_DAYS}
SELECT account_id, provider, service, date, cost, region, lines, is_anomaly, anomaly_severity FROM service_days"""

DEDUPE_SERVICE_DAYS_SQL = f"""WITH {CURRENT_LINES},
ranked AS (
  SELECT account_id, provider, service, CAST(usage_start AS DATE) AS date, line_id, region, cost,
    row_number() OVER (PARTITION BY account_id, provider, service, CAST(usage_start AS DATE)
                       ORDER BY usage_start, line_id) AS rn
  FROM current_lines)
SELECT account_id, provider, service, date, line_id, region, cost FROM ranked WHERE rn = 1"""

COLLAPSE_LINE_ITEMS_SQL = f"""WITH {CURRENT_LINES}
SELECT account_id, CAST(usage_start AS DATE) AS date, provider, service,
  CASE WHEN regexp_replace(region, '^\\s+|\\s+$', '', 'g') IS NULL
            OR regexp_replace(region, '^\\s+|\\s+$', '', 'g') = '' THEN 'unknown'
       ELSE regexp_replace(region, '^\\s+|\\s+$', '', 'g') END AS region,
  CAST(sum(cost) AS DECIMAL(38,10)) AS cost, count(*) AS lines
FROM current_lines WHERE cost IS NOT NULL AND cost >= 0
GROUP BY ALL"""

IMPUTE_AND_FLOOR_COST_SQL = f"""WITH {CLEAN_DAYS}
SELECT account_id, provider, service, date, cost, imputed FROM clean_days"""

CALENDAR_FEATURES_SQL = f"""WITH {SERVICE_DAYS}
SELECT account_id, provider, service, date,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(day(date) AS INTEGER) AS day_of_month,
  CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
  CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend, CAST(weekofyear(date) AS INTEGER) AS week_of_year
FROM service_days"""

DAILY_AGGREGATES_SQL = f"""WITH {DAILY}
SELECT account_id, provider, date, total_cost, service_count, max_service_cost, cost_std, has_anomaly, anomaly_count
FROM daily"""

SIGMA_BANDS_SQL = f"""WITH {BANDS}
SELECT account_id, provider, date, total_cost, rolling_mean_7d, rolling_std_7d, rolling_mean_14d, rolling_std_14d,
  rolling_mean_30d, rolling_std_30d, upper_bound_2sigma, lower_bound_2sigma, z_score
FROM bands"""

DENSIFY_DAILY_SQL = f"""WITH {DAILY},
spans AS (
  SELECT account_id, provider, date, total_cost,
    coalesce(lead(date) OVER (PARTITION BY account_id, provider ORDER BY date) - 1, date) AS end_date
  FROM daily)
SELECT account_id, provider, CAST(d.day AS DATE) AS date, total_cost, CAST(d.day AS DATE) <> date AS filled
FROM spans, LATERAL (SELECT unnest(generate_series(date, end_date, INTERVAL 1 DAY)) AS day) d"""

SPENDING_SLICE_SQL = f"""WITH {DAILY}
SELECT account_id, provider, date, coalesce(total_cost, 0.0) AS total_cost, has_anomaly FROM daily"""

SERVICE_ROLLING_STATS_SQL = f"""WITH {CLEAN_DAYS},
r AS (
  SELECT *, {_rolling('cost', 'account_id, provider, service', 7)},
    {_rolling('cost', 'account_id, provider, service', 14)},
    {_rolling('cost', 'account_id, provider, service', 30)}
  FROM clean_days)
SELECT account_id, provider, service, date, rolling_mean_7d, rolling_std_7d, rolling_mean_14d, rolling_std_14d,
  rolling_mean_30d, rolling_std_30d,
  (cost - rolling_mean_7d) / (rolling_std_7d + 1e-9) AS deviation_7d,
  (cost - rolling_mean_30d) / (rolling_std_30d + 1e-9) AS deviation_30d
FROM r"""

LAG_GROWTH_SQL = f"""WITH {CLEAN_DAYS},
l AS (
  SELECT *, lag(cost, 1) OVER (PARTITION BY account_id, provider, service ORDER BY date) AS cost_lag_1d,
    lag(cost, 7) OVER (PARTITION BY account_id, provider, service ORDER BY date) AS cost_lag_7d
  FROM clean_days)
SELECT account_id, provider, service, date, cost_lag_1d, cost_lag_7d,
  (cost - cost_lag_1d) / (cost_lag_1d + 1e-9) AS growth_1d, (cost - cost_lag_7d) / (cost_lag_7d + 1e-9) AS growth_7d
FROM l"""

MONTH_TO_DATE_COST_SQL = f"""WITH {CLEAN_DAYS}
SELECT account_id, provider, service, date, strftime(date, '%Y-%m') AS month_key,
  sum(cost) OVER (PARTITION BY account_id, provider, service, strftime(date, '%Y-%m') ORDER BY date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_monthly_cost
FROM clean_days"""

COST_PERCENTILE_SQL = f"""WITH {CLEAN_DAYS}
SELECT a.account_id, a.provider, a.service, a.date,
  CASE WHEN a.cost IS NULL THEN NULL ELSE
    ((SELECT count(*) FROM clean_days b WHERE b.account_id = a.account_id AND b.provider = a.provider
        AND b.service = a.service AND b.cost < a.cost)
     + ((SELECT count(*) FROM clean_days b WHERE b.account_id = a.account_id AND b.provider = a.provider
        AND b.service = a.service AND b.cost = a.cost) + 1) / 2.0)
    / (SELECT count(b.cost) FROM clean_days b WHERE b.account_id = a.account_id AND b.provider = a.provider
        AND b.service = a.service) END AS cost_percentile
FROM clean_days a"""

SERVICE_SHARE_SQL = f"""WITH {CLEAN_DAYS}
SELECT account_id, provider, service, date, cost,
  sum(cost) OVER (PARTITION BY account_id, provider, date) AS provider_daily_total,
  cost / (sum(cost) OVER (PARTITION BY account_id, provider, date) + 1e-9) AS service_share
FROM clean_days"""

TRAILING_BASELINE_SQL = f"""WITH {BASELINES}
SELECT account_id, provider, service, date, cost, baseline_mean, baseline_std FROM baselines"""

SPIKE_DRIVERS_SQL = f"""WITH {DRIVERS}
SELECT account_id, provider, date, rank, service, region, actual_cost, baseline_cost, excess_usd,
  pct_above_baseline, z_score, share_of_excess_pct
FROM drivers"""

BAND_BREACH_DRIVERS_SQL = f"""WITH {DRIVERS}, {DAILY_CTE}, {BANDS_CTE}
SELECT b.account_id, b.provider, b.date, b.total_cost, b.upper_bound_2sigma AS upper_bound,
  d.rank, d.service, d.region, d.excess_usd, d.share_of_excess_pct
FROM bands b LEFT JOIN drivers d USING (account_id, provider, date)
WHERE b.total_cost > b.upper_bound_2sigma"""

SERVICE_BAND_BREACHES_SQL = f"""WITH {BASELINES}
SELECT account_id, provider, service, date, cost, baseline_mean, baseline_std,
  (cost - baseline_mean) / (baseline_std + 1e-9) AS z, is_anomaly
FROM baselines
WHERE cost IS NOT NULL AND baseline_mean IS NOT NULL AND cost > baseline_mean + 2 * baseline_std"""

TEMPORAL_SPLIT_SQL = f"""WITH {SERVICE_DAYS}, {_split(0.70, 0.85)}
SELECT date, split FROM split"""

RECENT_WINDOW_SPLIT_SQL = f"""WITH {SERVICE_DAYS},
dates AS (SELECT DISTINCT date FROM service_days WHERE date IS NOT NULL),
numbered AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS k, count(*) OVER () AS n FROM dates)
SELECT date, CASE WHEN k >= n - least(45, greatest(14, floor(n / 4))) THEN 'detect' ELSE 'train' END AS split
FROM numbered WHERE n >= 60"""

HISTORY_CHECK_SQL = f"""WITH {SERVICE_DAYS}
SELECT account_id, provider, min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT date) AS days, count(DISTINCT date) >= 60 AS passes
FROM service_days GROUP BY account_id, provider"""

LABELLED_ANOMALY_SPEND_SQL = f"""WITH {CLEAN_DAYS}
SELECT account_id, provider, date, count(*) AS labelled_services, sum(cost) AS labelled_cost
FROM clean_days WHERE is_anomaly GROUP BY account_id, provider, date"""

DAILY_FEATURE_VECTORS_SQL = f"""WITH {BANDS}
SELECT account_id, provider, date,
  [coalesce(total_cost, 0.0), coalesce(cost_std, 0.0), coalesce(max_service_cost, 0.0),
   coalesce(rolling_mean_7d, 0.0), coalesce(rolling_std_7d, 0.0), coalesce(rolling_mean_14d, 0.0),
   coalesce(rolling_std_14d, 0.0), coalesce(rolling_mean_30d, 0.0), coalesce(rolling_std_30d, 0.0),
   coalesce(z_score, 0.0)] AS features,
  CASE WHEN has_anomaly THEN 1 ELSE 0 END AS label
FROM bands"""

_SERIES = "PARTITION BY account_id, provider, service"


def _level(expr: str, k: int) -> str:
    frame = f"OVER ({_SERIES} ORDER BY date ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN min(cost) {frame} = max(cost) {frame} THEN 0.0 ELSE {expr} END"


SERVICE_FEATURE_VECTORS_SQL = f"""WITH {CLEAN_DAYS},
r AS (
  SELECT *, {_rolling('cost', 'account_id, provider, service', 7)}, {_rolling('cost', 'account_id, provider, service', 30)},
    lag(cost, 1) OVER ({_SERIES} ORDER BY date) AS lag1, lag(cost, 7) OVER ({_SERIES} ORDER BY date) AS lag7,
    CASE WHEN cost IS NOT NULL THEN
      (rank() OVER ({_SERIES} ORDER BY cost NULLS LAST) - 1 + (count(cost) OVER ({_SERIES}, cost) + 1) / 2.0) / count(cost) OVER ({_SERIES}) END AS pct,
    cost / (sum(cost) OVER (PARTITION BY account_id, provider, date) + 1e-9) AS share
  FROM clean_days)
SELECT account_id, provider, service, date,
  list_transform([cost, {_level('(cost - rolling_mean_7d) / (rolling_std_7d + 1e-9)', 7)},
    {_level('(cost - rolling_mean_30d) / (rolling_std_30d + 1e-9)', 30)}, (cost - lag1) / (lag1 + 1e-9), (cost - lag7) / (lag7 + 1e-9),
    pct, share, isodow(date) - 1, CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END, day(date), month(date), rolling_mean_7d,
    {_level('rolling_std_7d', 7)}, rolling_mean_30d], lambda x: coalesce(CAST(x AS DOUBLE), 0.0)) AS features,
  CASE WHEN is_anomaly THEN 1 ELSE 0 END AS label
FROM r"""

PROVIDER_COST_DRIVERS_SQL = f"""WITH {CLEAN_DAYS},
monthly AS (SELECT provider, service, date_trunc('month', date) AS m, coalesce(sum(cost), 0) AS cost FROM clean_days GROUP BY ALL),
months AS (SELECT DISTINCT provider, m FROM monthly),
services AS (SELECT DISTINCT provider, service FROM monthly),
pairs AS (
  SELECT a.provider, a.m, s.service, coalesce(n.cost, 0) AS cost, coalesce(p.cost, 0) AS previous_cost
  FROM months a JOIN months b ON b.provider = a.provider AND b.m = a.m - INTERVAL 1 MONTH JOIN services s ON s.provider = a.provider
  LEFT JOIN monthly n ON n.provider = a.provider AND n.service = s.service AND n.m = a.m
  LEFT JOIN monthly p ON p.provider = a.provider AND p.service = s.service AND p.m = b.m),
grown AS (
  SELECT *, {_r('cost - previous_cost', 2)} AS growth_usd,
    {_r('sum(cost) OVER (PARTITION BY provider, m) - sum(previous_cost) OVER (PARTITION BY provider, m)', 2)} AS provider_change_usd
  FROM pairs),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY provider, m ORDER BY growth_usd DESC, service) AS rnk,
    100 * growth_usd / sum(growth_usd) OVER (PARTITION BY provider, m) AS share_of_growth_pct
  FROM grown WHERE growth_usd > 0)
SELECT provider, strftime(m, '%Y-%m') AS month, CAST(rnk AS INTEGER) AS rank, service, previous_cost, cost, growth_usd,
  share_of_growth_pct, provider_change_usd
FROM ranked WHERE rnk <= 3"""

_FEATURES = ["cost", "deviation_7d", "deviation_30d", "growth_1d", "growth_7d", "cost_percentile",
             "rolling_mean_7d", "rolling_std_7d"]

FEATURE_CORRELATION_SQL = f"""WITH {CLEAN_DAYS},
r AS (
  SELECT *, {_rolling('cost', 'account_id, provider, service', 7)},
    {_rolling('cost', 'account_id, provider, service', 30)},
    lag(cost, 1) OVER (PARTITION BY account_id, provider, service ORDER BY date) AS lag1,
    lag(cost, 7) OVER (PARTITION BY account_id, provider, service ORDER BY date) AS lag7,
    CASE WHEN cost IS NULL THEN NULL ELSE
      (rank() OVER (PARTITION BY account_id, provider, service ORDER BY cost NULLS LAST) - 1
       + (count(cost) OVER (PARTITION BY account_id, provider, service, cost) + 1) / 2.0)
      / count(cost) OVER (PARTITION BY account_id, provider, service) END AS cost_percentile
  FROM clean_days),
f AS (
  SELECT date, cost, (cost - rolling_mean_7d) / (rolling_std_7d + 1e-9) AS deviation_7d,
    (cost - rolling_mean_30d) / (rolling_std_30d + 1e-9) AS deviation_30d,
    (cost - lag1) / (lag1 + 1e-9) AS growth_1d, (cost - lag7) / (lag7 + 1e-9) AS growth_7d,
    cost_percentile, rolling_mean_7d, rolling_std_7d
  FROM r),
{_split(0.70, 0.80)},
t AS (SELECT f.* FROM f JOIN split s USING (date) WHERE s.split = 'train')
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    + (f"CASE WHEN var_pop({a}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN 1.0 END AS corr FROM t"
       if a == b else
       f"CASE WHEN regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
       f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS corr FROM t")
    for a in _FEATURES for b in _FEATURES
)
