-- Billing history per cohort user from periods started by 2024-10-27; zeros without periods.
WITH cur AS (
    SELECT user_id, signup_date, churn_date FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
), coh AS (
    SELECT user_id FROM cur
    WHERE signup_date <= DATE '2024-10-27' AND (churn_date IS NULL OR churn_date > DATE '2024-10-27')
), g AS (
    SELECT user_id, sum(renewed) AS ren, count(renewed) AS per, sum(payment_failed) AS fail,
           count(DISTINCT lower(trim(plan))) AS plans, sum(monthly_price) AS rev, count(*) AS n
    FROM subscriptions WHERE period_start <= DATE '2024-10-27' GROUP BY user_id
)
SELECT c.user_id,
  coalesce(ren, 0)::BIGINT AS n_renewals,
  coalesce(per, 0)::BIGINT AS n_total_periods,
  coalesce(fail, 0)::BIGINT AS n_payment_failures,
  coalesce(greatest(plans - 1, 0), 0)::BIGINT AS n_plan_changes,
  coalesce(rev, 0)::DOUBLE AS total_revenue,
  CAST(coalesce(fail, 0) > 0 AS INTEGER) AS has_payment_failure,
  coalesce(fail::DOUBLE / n, 0)::DOUBLE AS payment_failure_rate
FROM coh c LEFT JOIN g ON g.user_id = c.user_id
