-- Per month: active, first-time and returning users.
WITH act AS (
    SELECT OwnerUserId AS user_id, CreationDate AS t, 'post' AS kind FROM posts WHERE OwnerUserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate, 'comment' FROM comments WHERE UserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate, 'vote' FROM votes WHERE UserId IS NOT NULL
),
m AS (SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', t)) AS month FROM act),
f AS (SELECT user_id, min(month) AS first FROM m GROUP BY 1)
SELECT month, count(*) AS active_users, count(*) FILTER (WHERE month = first) AS new_users,
       count(*) - count(*) FILTER (WHERE month = first) AS returning_users
FROM m JOIN f USING (user_id) GROUP BY 1
