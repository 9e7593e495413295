-- Churn flag and tenure of each current user as observed at 2024-12-31.
WITH cur AS (
    SELECT user_id, signup_date, churn_date FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
)
SELECT user_id,
  CASE WHEN churn_date <= DATE '2024-12-31' THEN churn_date END AS churn_date_observed,
  CAST(churn_date <= DATE '2024-12-31' AND churn_date IS NOT NULL AS INTEGER) AS churned_observed,
  CAST(greatest(coalesce(CASE WHEN churn_date <= DATE '2024-12-31' THEN churn_date END, DATE '2024-12-31') - signup_date, 1) AS INTEGER) AS tenure_observed
FROM cur
