-- Recency (smallest ago in 0..59, else 999) and the recent (0..7) versus older (8..30) trends of sessions and minutes.
WITH cur AS (
    SELECT user_id, signup_date, churn_date FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
), coh AS (
    SELECT user_id FROM cur
    WHERE signup_date <= DATE '2024-10-27' AND (churn_date IS NULL OR churn_date > DATE '2024-10-27')
), a AS (
    SELECT user_id, n_sessions, total_duration_min, DATE '2024-10-27' - activity_date AS ago
    FROM daily_activity WHERE activity_date BETWEEN DATE '2024-08-29' AND DATE '2024-10-27'
), g AS (
    SELECT c.user_id,
      min(ago) AS recency,
      coalesce(sum(CASE WHEN ago <= 7 THEN n_sessions END), 0)::DOUBLE AS r,
      coalesce(sum(CASE WHEN ago BETWEEN 8 AND 30 THEN n_sessions END), 0)::DOUBLE AS o,
      count(CASE WHEN ago <= 30 THEN 1 END) AS rows30,
      avg(CASE WHEN ago <= 7 THEN total_duration_min END) AS m_recent,
      avg(CASE WHEN ago BETWEEN 8 AND 30 THEN total_duration_min END) AS m_older
    FROM coh c LEFT JOIN a ON a.user_id = c.user_id
    GROUP BY c.user_id
)
SELECT user_id,
  CAST(coalesce(recency, 999) AS INTEGER) AS days_since_last_activity,
  CASE WHEN o > 0 THEN least(greatest(r / (o / (23.0 / 7.0)), 0), 5)
       WHEN r > 0 THEN 2.0 ELSE 0.0 END::DOUBLE AS engagement_trend_ratio,
  CASE WHEN rows30 = 0 THEN 0.0
       WHEN m_older IS NULL OR m_older = 0 THEN 1.0
       ELSE least(greatest(coalesce(m_recent, 0) / m_older, 0), 5) END::DOUBLE AS duration_trend_ratio
FROM g
