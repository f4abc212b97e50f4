-- Per UTC day: distinct active users overall and per kind.
WITH act AS (
    SELECT OwnerUserId AS user_id, CreationDate AS t, 'post' AS kind FROM posts WHERE OwnerUserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate, 'comment' FROM comments WHERE UserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate, 'vote' FROM votes WHERE UserId IS NOT NULL
)
SELECT CAST(timezone('UTC', t) AS DATE) AS day, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE kind = 'post') AS posters,
       count(DISTINCT user_id) FILTER (WHERE kind = 'comment') AS commenters,
       count(DISTINCT user_id) FILTER (WHERE kind = 'vote') AS voters
FROM act GROUP BY 1
