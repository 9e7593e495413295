-- 30-day billing periods of every paid current user from signup; the last one unrenewed for churners.
WITH cur AS (
    SELECT user_id, signup_date, lower(trim(plan)) AS plan, monthly_price, churn_date FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
), life AS (
    SELECT *, churn_date IS NOT NULL AND churn_date <= DATE '2024-12-31' AS churned_obs,
      greatest(coalesce(CASE WHEN churn_date <= DATE '2024-12-31' THEN churn_date END, DATE '2024-12-31') - signup_date, 1) AS tenure
    FROM cur WHERE plan IN ('basic', 'premium')
), p AS (
    SELECT *, greatest(floor(tenure / 30), 1)::INTEGER AS n_periods FROM life
)
SELECT user_id, (signup_date + INTERVAL (30 * j) DAY)::DATE AS period_start,
       (signup_date + INTERVAL (30 * j + 30) DAY)::DATE AS period_end, plan, monthly_price,
       CAST(CASE WHEN churned_obs AND j = n_periods - 1 THEN 0 ELSE 1 END AS INTEGER) AS renewed
FROM p, range(0, n_periods) AS r(j)
