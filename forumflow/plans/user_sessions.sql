-- Sessions of posts and comments per user: a gap of more than 30 minutes starts a new one.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
),
ev AS (
    SELECT OwnerUserId AS user_id, CreationDate AS t, 1 AS p FROM cur WHERE OwnerUserId IS NOT NULL
    UNION ALL
    SELECT UserId, CreationDate, 0 FROM (SELECT DISTINCT ON (Id) UserId, CreationDate FROM comments WHERE UserId IS NOT NULL)
),
g AS (
    SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
    FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY t)
),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, timezone('UTC', min(t)) AS session_start, timezone('UTC', max(t)) AS session_end, count(*) AS events, sum(p) AS posts
FROM s GROUP BY user_id, sid
