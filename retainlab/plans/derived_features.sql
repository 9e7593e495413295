-- The five derived churn features per cohort user at 2024-10-27.
WITH cur AS (
    SELECT user_id, signup_date, churn_date, monthly_price FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
), coh AS (
    SELECT user_id, coalesce(monthly_price, 0) AS price, (DATE '2024-10-27' - signup_date)::DOUBLE AS tenure FROM cur
    WHERE signup_date <= DATE '2024-10-27' AND (churn_date IS NULL OR churn_date > DATE '2024-10-27')
), s AS (
    SELECT user_id,
      sum(CASE WHEN DATE '2024-10-27' - activity_date <= 30 THEN n_sessions ELSE 0 END)::DOUBLE AS s30,
      sum(CASE WHEN DATE '2024-10-27' - activity_date <= 7 THEN n_sessions ELSE 0 END)::DOUBLE AS s7
    FROM daily_activity WHERE activity_date BETWEEN DATE '2024-09-27' AND DATE '2024-10-27' GROUP BY user_id
), t AS (
    SELECT user_id, count(*)::DOUBLE AS t,
      count(CASE WHEN DATE '2024-10-27' - created_date <= 7 THEN 1 END)::DOUBLE AS t7
    FROM support_tickets WHERE created_date <= DATE '2024-10-27' GROUP BY user_id
), j AS (
    SELECT c.user_id, price, tenure, coalesce(s30, 0) AS s30, coalesce(s7, 0) AS s7,
           coalesce(t, 0) AS t, coalesce(t7, 0) AS t7
    FROM coh c LEFT JOIN s ON s.user_id = c.user_id LEFT JOIN t ON t.user_id = c.user_id
)
SELECT user_id,
  (CASE WHEN price = 0 THEN s30 ELSE s30 / price END)::DOUBLE AS sessions_per_dollar,
  (t / greatest(tenure / 30.0, 1.0))::DOUBLE AS ticket_rate_monthly,
  (CASE WHEN s30 > 0 THEN least(greatest((s7 * 30.0 / 7.0) / s30, 0), 5) ELSE 0 END)::DOUBLE AS activity_acceleration,
  (ln(1 + tenure) * ln(1 + s30))::DOUBLE AS tenure_x_engagement,
  (CASE WHEN t > 0 THEN t7 / t ELSE 0 END)::DOUBLE AS support_escalation
FROM j
