-- Per-row means and sums of activity counters over ago 0..30 per cohort user; 0 without rows.
WITH cur AS (
    SELECT user_id, signup_date, churn_date FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
), coh AS (
    SELECT user_id FROM cur
    WHERE signup_date <= DATE '2024-10-27' AND (churn_date IS NULL OR churn_date > DATE '2024-10-27')
), a AS (
    SELECT * FROM daily_activity WHERE activity_date BETWEEN DATE '2024-09-27' AND DATE '2024-10-27'
)
SELECT c.user_id,
  coalesce(avg(total_duration_min), 0)::DOUBLE AS avg_session_duration_30d,
  coalesce(avg(n_sessions), 0)::DOUBLE AS avg_sessions_per_day_30d,
  coalesce(avg(n_content_items), 0)::DOUBLE AS avg_content_items_30d,
  coalesce(avg(n_distinct_categories), 0)::DOUBLE AS avg_categories_30d,
  coalesce(avg(n_features_used), 0)::DOUBLE AS avg_features_used_30d,
  coalesce(avg(n_searches), 0)::DOUBLE AS avg_searches_30d,
  coalesce(sum(n_shares), 0)::BIGINT AS total_shares_30d,
  coalesce(sum(pages_viewed), 0)::BIGINT AS total_pages_30d
FROM coh c LEFT JOIN a ON a.user_id = c.user_id
GROUP BY c.user_id
