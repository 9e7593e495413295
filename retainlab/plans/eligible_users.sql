-- Labelled cohort at 2024-10-27: current users signed up by the snapshot and not churned on or before it.
WITH cur AS (
    SELECT user_id, signup_date, lower(trim(plan)) AS plan, monthly_price, lower(trim(platform)) AS platform,
           country, age_bucket, segment, churn_date
    FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
)
SELECT user_id, signup_date, plan, monthly_price, platform, country, age_bucket, segment,
       CAST(DATE '2024-10-27' - signup_date AS INTEGER) AS tenure_at_snapshot,
       CAST(CASE WHEN churn_date > DATE '2024-10-27' AND churn_date <= DATE '2024-11-26' THEN 1 ELSE 0 END AS INTEGER) AS churned_target,
       CAST(CASE plan WHEN 'free' THEN 0 WHEN 'basic' THEN 1 WHEN 'premium' THEN 2 ELSE 0 END AS INTEGER) AS plan_encoded,
       CAST(coalesce(platform = 'android', false) AS INTEGER) AS platform_android,
       CAST(coalesce(platform = 'ios', false) AS INTEGER) AS platform_ios,
       CAST(coalesce(platform = 'web', false) AS INTEGER) AS platform_web
FROM cur
WHERE signup_date <= DATE '2024-10-27' AND (churn_date IS NULL OR churn_date > DATE '2024-10-27')
