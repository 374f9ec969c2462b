"""Reference SQL (DuckDB) of the jobs that follow up on detections."""

from spendscope.plans.alerting_sql import RANKED_FINDINGS_SQL

SPEND_INCIDENTS_SQL = f"""WITH findings AS ({RANKED_FINDINGS_SQL}),
starts AS (
  SELECT f.account_id, f.provider, f.date AS first_date,
    lead(f.date) OVER (PARTITION BY f.account_id, f.provider ORDER BY f.date) AS next_start
  FROM findings f ANTI JOIN findings g
    ON g.account_id = f.account_id AND g.provider = f.provider AND g.date = f.date - INTERVAL 1 DAY),
placed AS (
  SELECT s.first_date, f.* FROM findings f JOIN starts s
    ON s.account_id = f.account_id AND s.provider = f.provider
      AND f.date >= s.first_date AND (s.next_start IS NULL OR f.date < s.next_start)),
services AS (
  SELECT account_id, provider, first_date, driver.service AS service, round(sum(driver.excess_usd), 2) AS excess
  FROM (SELECT account_id, provider, first_date, unnest(drivers) AS driver FROM placed) GROUP BY ALL),
top AS (
  SELECT * FROM services
  QUALIFY row_number() OVER (PARTITION BY account_id, provider, first_date ORDER BY excess DESC, service) = 1),
incidents AS (
  SELECT account_id, provider, first_date, max(date) AS last_date, count(*) AS days, max(ensemble_score) AS max_score,
    round(sum(actual_cost), 2) AS actual_cost, round(sum(greatest(coalesce(excess_usd, 0), 0)), 2) AS excess_usd
  FROM placed GROUP BY ALL)
SELECT i.*, t.service AS top_service, t.excess AS top_service_excess_usd
FROM incidents i LEFT JOIN top t USING (account_id, provider, first_date)"""

# Looks up the version of every line that each prediction could have known, one by one.
PREDICTION_COMPLETENESS_SQL = """WITH lines AS (
  SELECT DISTINCT line_id, ingested_at, account_id, provider, CAST(usage_start AS DATE) AS date, cost FROM billing_lines),
days AS (SELECT DISTINCT line_id, account_id, provider, date FROM lines),
seen AS (
  SELECT p.prediction_id, p.account_id = l.account_id AND p.provider = l.provider AND p.date = l.date AS here,
    l.cost, l.ingested_at <= p.emitted_at AS known,
    row_number() OVER (PARTITION BY p.prediction_id, l.line_id, l.ingested_at <= p.emitted_at ORDER BY l.ingested_at DESC) AS nth_known,
    row_number() OVER (PARTITION BY p.prediction_id, l.line_id ORDER BY l.ingested_at DESC) AS nth
  FROM prediction_feed p JOIN days d USING (account_id, provider, date) JOIN lines l ON l.line_id = d.line_id),
sums AS (
  SELECT prediction_id,
    count(*) FILTER (here AND known AND nth_known = 1) AS known_lines,
    sum(cost) FILTER (here AND known AND nth_known = 1) AS known_cost,
    count(*) FILTER (here AND nth = 1) AS final_lines,
    sum(cost) FILTER (here AND nth = 1) AS final_cost
  FROM seen GROUP BY prediction_id)
SELECT p.prediction_id, p.account_id, p.provider, p.date, p.emitted_at,
  coalesce(known_lines, 0) AS known_lines, CAST(coalesce(known_cost, 0) AS DECIMAL(38,10)) AS known_cost,
  coalesce(final_lines, 0) AS final_lines, CAST(coalesce(final_cost, 0) AS DECIMAL(38,10)) AS final_cost,
  coalesce(known_lines, 0) = coalesce(final_lines, 0) AND coalesce(known_cost, 0) = coalesce(final_cost, 0) AS complete
FROM prediction_feed p LEFT JOIN sums USING (prediction_id)"""
