-- Retention split by asking a question within 24 hours of signup.
WITH cu AS (
    SELECT * FROM users
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST,
                                                   CASE WHEN regexp_full_match(trim(Reputation), '[+-]?[0-9]+') THEN TRY_CAST(trim(Reputation) AS BIGINT) END DESC NULLS LAST, Views DESC NULLS LAST) = 1
), act AS (
    SELECT OwnerUserId AS user_id, CreationDate AS t, 'post' AS kind FROM posts WHERE OwnerUserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate, 'comment' FROM comments WHERE UserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate, 'vote' FROM votes WHERE UserId IS NOT NULL
),
su AS (SELECT Id AS user_id, timezone('UTC', CreationDate) AS signup, CAST(timezone('UTC', CreationDate) AS DATE) AS sday FROM cu WHERE CreationDate IS NOT NULL),
offs AS (SELECT su.user_id, date_diff('day', su.sday, CAST(timezone('UTC', a.t) AS DATE)) AS o FROM act a JOIN su ON a.user_id = su.user_id),
per AS (SELECT user_id, min(o) AS first_o, bool_or(o BETWEEN 31 AND 60) AS retained FROM offs GROUP BY user_id),
el AS (SELECT su.*, per.retained FROM su JOIN per USING (user_id)
       WHERE per.first_o <= 30 AND su.sday + INTERVAL 60 DAY <= DATE '2024-01-01'),
early AS (SELECT DISTINCT su.user_id FROM posts p JOIN su ON p.OwnerUserId = su.user_id
          WHERE CASE WHEN regexp_full_match(trim(p.PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(p.PostTypeId) AS INTEGER) END = 1 AND timezone('UTC', p.CreationDate) >= su.signup
            AND timezone('UTC', p.CreationDate) <= su.signup + INTERVAL 24 HOUR),
f AS (SELECT el.*, el.user_id IN (SELECT user_id FROM early) AS asked FROM el)
SELECT asked AS asked_within_24h, count(*) AS eligible_users, count(*) FILTER (WHERE retained) AS retained_users,
       CAST((count(*) FILTER (WHERE retained) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS retention_rate_pct
FROM f GROUP BY 1
