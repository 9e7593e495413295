-- Active days, sessions and minutes per cohort user in the trailing 3/7/14/30-day (ago 0..w) and 60-day (ago 0..59) windows.
WITH cur AS (
    SELECT user_id, signup_date, churn_date FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
), coh AS (
    SELECT user_id FROM cur
    WHERE signup_date <= DATE '2024-10-27' AND (churn_date IS NULL OR churn_date > DATE '2024-10-27')
), a AS (
    SELECT user_id, activity_date, n_sessions, total_duration_min, DATE '2024-10-27' - activity_date AS ago
    FROM daily_activity
)
SELECT c.user_id,
  CAST(count(DISTINCT CASE WHEN ago BETWEEN 0 AND 3 THEN activity_date END) AS BIGINT) AS active_days_3d,
  CAST(coalesce(sum(CASE WHEN ago BETWEEN 0 AND 3 THEN n_sessions END), 0) AS BIGINT) AS total_sessions_3d,
  CAST(coalesce(sum(CASE WHEN ago BETWEEN 0 AND 3 THEN total_duration_min END), 0) AS BIGINT) AS total_duration_3d,
  CAST(count(DISTINCT CASE WHEN ago BETWEEN 0 AND 7 THEN activity_date END) AS BIGINT) AS active_days_7d,
  CAST(coalesce(sum(CASE WHEN ago BETWEEN 0 AND 7 THEN n_sessions END), 0) AS BIGINT) AS total_sessions_7d,
  CAST(coalesce(sum(CASE WHEN ago BETWEEN 0 AND 7 THEN total_duration_min END), 0) AS BIGINT) AS total_duration_7d,
  CAST(count(DISTINCT CASE WHEN ago BETWEEN 0 AND 14 THEN activity_date END) AS BIGINT) AS active_days_14d,
  CAST(coalesce(sum(CASE WHEN ago BETWEEN 0 AND 14 THEN n_sessions END), 0) AS BIGINT) AS total_sessions_14d,
  CAST(coalesce(sum(CASE WHEN ago BETWEEN 0 AND 14 THEN total_duration_min END), 0) AS BIGINT) AS total_duration_14d,
  CAST(count(DISTINCT CASE WHEN ago BETWEEN 0 AND 30 THEN activity_date END) AS BIGINT) AS active_days_30d,
  CAST(coalesce(sum(CASE WHEN ago BETWEEN 0 AND 30 THEN n_sessions END), 0) AS BIGINT) AS total_sessions_30d,
  CAST(coalesce(sum(CASE WHEN ago BETWEEN 0 AND 30 THEN total_duration_min END), 0) AS BIGINT) AS total_duration_30d,
  CAST(count(DISTINCT CASE WHEN ago BETWEEN 0 AND 59 THEN activity_date END) AS BIGINT) AS active_days_60d,
  CAST(coalesce(sum(CASE WHEN ago BETWEEN 0 AND 59 THEN n_sessions END), 0) AS BIGINT) AS total_sessions_60d,
  CAST(coalesce(sum(CASE WHEN ago BETWEEN 0 AND 59 THEN total_duration_min END), 0) AS BIGINT) AS total_duration_60d
FROM coh c LEFT JOIN a ON a.user_id = c.user_id
GROUP BY c.user_id
