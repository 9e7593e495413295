-- Weekend share of sessions and coefficient of variation of daily session totals over ago 0..29.
WITH cur AS (
    SELECT user_id, signup_date, churn_date FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
), coh AS (
    SELECT user_id FROM cur
    WHERE signup_date <= DATE '2024-10-27' AND (churn_date IS NULL OR churn_date > DATE '2024-10-27')
), days AS (
    SELECT user_id, activity_date, sum(n_sessions)::DOUBLE AS s, isodow(activity_date) >= 6 AS weekend
    FROM daily_activity WHERE activity_date BETWEEN DATE '2024-09-28' AND DATE '2024-10-27'
    GROUP BY user_id, activity_date
), g AS (
    SELECT user_id, sum(CASE WHEN weekend THEN s ELSE 0 END) AS we, sum(s) AS tot,
           stddev_samp(s) AS sd, avg(s) AS mu
    FROM days GROUP BY user_id
)
SELECT c.user_id,
  coalesce(CASE WHEN tot <> 0 THEN we / tot END, 0.0)::DOUBLE AS weekend_ratio,
  coalesce(CASE WHEN mu <> 0 THEN sd / mu END, 0.0)::DOUBLE AS engagement_cv
FROM coh c LEFT JOIN g ON g.user_id = c.user_id
