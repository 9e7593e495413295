-- Users with sessions in 2024-09-27..2024-10-27 or tickets up to 2024-10-27, both values attached.
WITH a AS (
    SELECT user_id, sum(n_sessions)::BIGINT AS sessions_30d FROM daily_activity
    WHERE activity_date BETWEEN DATE '2024-09-27' AND DATE '2024-10-27' GROUP BY user_id
), b AS (
    SELECT user_id, count(*)::BIGINT AS tickets FROM support_tickets
    WHERE created_date <= DATE '2024-10-27' GROUP BY user_id
)
SELECT coalesce(a.user_id, b.user_id) AS user_id, sessions_30d, tickets
FROM a FULL OUTER JOIN b ON a.user_id = b.user_id
