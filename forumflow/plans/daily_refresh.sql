-- Rows that the refresh of December 2023 takes from each source table, and rows of each table afterwards.
WITH held AS (
SELECT 'posts' AS table_name, count(*) AS row_count FROM posts
UNION ALL
SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL
SELECT 'comments' AS table_name, count(*) AS row_count FROM comments
UNION ALL
SELECT 'votes' AS table_name, count(*) AS row_count FROM votes
UNION ALL
SELECT 'badges' AS table_name, count(*) AS row_count FROM badges
UNION ALL
SELECT 'postlinks' AS table_name, count(*) AS row_count FROM postlinks
UNION ALL
SELECT 'posthistory' AS table_name, count(*) AS row_count FROM posthistory
UNION ALL
SELECT 'post_type', 8
UNION ALL
SELECT 'post_history_type', 41
UNION ALL
SELECT 'dim_users', count(*) FROM users
UNION ALL
SELECT 'fact_posts', count(*) FROM posts
UNION ALL
SELECT 'activation_rate', count(*) FROM (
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
)
UNION ALL
SELECT 'engagement_velocity', count(*) FROM (
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
), q AS (
    SELECT Id, Title, Tags, CreationDate, ViewCount, AnswerCount, Score,
           (epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00') // 1000000) - (epoch_us(CreationDate) // 1000000) AS secs,
           CAST(COALESCE(ViewCount, 0) AS HUGEINT) + 10 * COALESCE(AnswerCount, 0) + 5 * COALESCE(Score, 0) AS pts
    FROM cur
    WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END = 1
), h AS (
    SELECT *, (2 * 1000000 * secs + 3600) // 7200 AS hmicro FROM q WHERE secs > 0
)
SELECT Id AS question_id, Title, Tags, timezone('UTC', CreationDate) AS CreationDate,
       CAST(((hmicro + 5000) // 10000) * 0.01 AS DECIMAL(24, 2)) AS hours_old,
       ViewCount, AnswerCount, Score,
       CAST(((200 * 1000000 * pts + hmicro) // (2 * hmicro)) * 0.01 AS DECIMAL(19, 2)) AS engagement_velocity_score
FROM h
WHERE hmicro > 0 AND pts > 0
)
)
SELECT table_name, CASE table_name WHEN 'posts' THEN (SELECT count(*) FROM posts WHERE timezone('UTC', CreationDate) >= TIMESTAMP '2023-12-01' AND timezone('UTC', CreationDate) < TIMESTAMP '2024-01-01') WHEN 'comments' THEN (SELECT count(*) FROM comments WHERE timezone('UTC', CreationDate) >= TIMESTAMP '2023-12-01' AND timezone('UTC', CreationDate) < TIMESTAMP '2024-01-01') WHEN 'votes' THEN (SELECT count(*) FROM votes WHERE timezone('UTC', CreationDate) >= TIMESTAMP '2023-12-01' AND timezone('UTC', CreationDate) < TIMESTAMP '2024-01-01') WHEN 'posthistory' THEN (SELECT count(*) FROM posthistory WHERE CreationDate >= 1701388800000000000 AND CreationDate < 1704067200000000000) WHEN 'users' THEN (SELECT count(*) FROM users) WHEN 'badges' THEN (SELECT count(*) FROM badges) WHEN 'postlinks' THEN (SELECT count(*) FROM postlinks) END AS rows_loaded, row_count
FROM held WHERE table_name NOT IN ('post_type', 'post_history_type')
