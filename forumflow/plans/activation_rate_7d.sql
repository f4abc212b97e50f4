-- Monthly cohorts activated within 7 calendar days of signup.
WITH cu AS (
    SELECT * FROM users
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST,
                                                   CASE WHEN regexp_full_match(trim(Reputation), '[+-]?[0-9]+') THEN TRY_CAST(trim(Reputation) AS BIGINT) END DESC NULLS LAST, Views DESC NULLS LAST) = 1
), act AS (
    SELECT OwnerUserId AS user_id, CreationDate AS t, 'post' AS kind FROM posts WHERE OwnerUserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate, 'comment' FROM comments WHERE UserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate, 'vote' FROM votes WHERE UserId IS NOT NULL
),
first AS (SELECT user_id, min(t) AS first_t FROM act GROUP BY user_id),
s AS (SELECT date_trunc('month', timezone('UTC', cu.CreationDate)) AS cohort_month,
             CASE WHEN f.first_t IS NOT NULL AND date_diff('day', CAST(timezone('UTC', cu.CreationDate) AS DATE), CAST(timezone('UTC', f.first_t) AS DATE)) <= 7 THEN 1 ELSE 0 END AS a
      FROM cu LEFT JOIN first f ON f.user_id = cu.Id)
SELECT cohort_month, CAST(count(*) AS BIGINT) AS total_users, CAST(sum(a) AS BIGINT) AS activated_users,
       CAST(((20000 * sum(a) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(27, 2)) AS activation_rate_pct
FROM s GROUP BY cohort_month
