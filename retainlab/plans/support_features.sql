-- Ticket history per cohort user up to 2024-10-27; satisfaction defaults to 3.0 when missing or 0.
WITH cur AS (
    SELECT user_id, signup_date, churn_date FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
), coh AS (
    SELECT user_id FROM cur
    WHERE signup_date <= DATE '2024-10-27' AND (churn_date IS NULL OR churn_date > DATE '2024-10-27')
), g AS (
    SELECT user_id, count(*) AS n, avg(satisfaction_score) AS sat, avg(resolution_hours) AS res,
      count(CASE WHEN DATE '2024-10-27' - created_date <= 30 THEN 1 END) AS t30,
      count(CASE WHEN DATE '2024-10-27' - created_date <= 7 THEN 1 END) AS t7,
      count(CASE WHEN lower(trim(category)) = 'cancellation_request' THEN 1 END) AS cancels,
      count(CASE WHEN lower(trim(category)) = 'billing' THEN 1 END) AS bills
    FROM support_tickets WHERE created_date <= DATE '2024-10-27' GROUP BY user_id
)
SELECT c.user_id,
  coalesce(n, 0)::BIGINT AS total_tickets,
  (CASE WHEN sat IS NULL OR sat = 0 THEN 3.0 ELSE sat END)::DOUBLE AS avg_satisfaction,
  coalesce(res, 0)::DOUBLE AS avg_resolution_hours,
  coalesce(t30, 0)::BIGINT AS tickets_last_30d,
  coalesce(t7, 0)::BIGINT AS tickets_last_7d,
  coalesce(cancels, 0)::BIGINT AS n_cancel_requests,
  coalesce(bills, 0)::BIGINT AS n_billing_tickets,
  CAST(coalesce(cancels, 0) > 0 AS INTEGER) AS has_cancel_request,
  CAST(coalesce(bills, 0) > 0 AS INTEGER) AS has_billing_issue
FROM coh c LEFT JOIN g ON g.user_id = c.user_id
