-- Monthly signup cohorts: users, users whose first activity came within 30
-- calendar days of signup, and the percentage (half up, 2 places).
WITH ranked_users AS (
    SELECT Id, CreationDate,
           row_number() OVER (
               PARTITION BY Id
               ORDER BY LastAccessDate DESC NULLS LAST,
                        CASE WHEN regexp_full_match(trim(Reputation), '[+-]?[0-9]+')
                             THEN TRY_CAST(trim(Reputation) AS BIGINT) END DESC NULLS LAST,
                        Views DESC NULLS LAST) AS rn
    FROM users
), cohorts AS (
    SELECT Id AS user_id,
           date_trunc('month', timezone('UTC', CreationDate)) AS cohort_month,
           timezone('UTC', CreationDate) AS signup_date
    FROM ranked_users WHERE rn = 1
), activity AS (
    SELECT OwnerUserId AS user_id, CreationDate AS t FROM posts WHERE OwnerUserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate FROM comments WHERE UserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate FROM votes WHERE UserId IS NOT NULL
), first_activity AS (
    SELECT user_id, min(timezone('UTC', t)) AS first_t FROM activity GROUP BY user_id
), status AS (
    SELECT c.cohort_month,
           CASE WHEN f.first_t IS NOT NULL
                     AND date_diff('day', CAST(c.signup_date AS DATE), CAST(f.first_t AS DATE)) <= 30
                THEN 1 ELSE 0 END AS activated
    FROM cohorts c LEFT JOIN first_activity f USING (user_id)
)
SELECT cohort_month,
       CAST(count(*) AS BIGINT) AS total_users,
       CAST(sum(activated) AS BIGINT) AS activated_users,
       CAST(((20000 * sum(activated) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(27, 2)) AS activation_rate_pct
FROM status
GROUP BY cohort_month
