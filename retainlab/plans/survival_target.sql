-- Censored outcome per cohort user at 2024-10-27 with observation end 2024-12-31.
WITH cur AS (
    SELECT user_id, signup_date, churn_date FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
)
SELECT user_id,
  CAST(greatest(least(coalesce(churn_date, DATE '2024-12-31'), DATE '2024-12-31') - DATE '2024-10-27', 1) AS INTEGER) AS duration,
  coalesce(churn_date > DATE '2024-10-27' AND churn_date <= DATE '2024-12-31', false) AS event
FROM cur
WHERE signup_date <= DATE '2024-10-27' AND (churn_date IS NULL OR churn_date > DATE '2024-10-27')
