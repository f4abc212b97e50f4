-- Earliest activity per user and kind.
WITH act AS (
    SELECT OwnerUserId AS user_id, CreationDate AS t, 'post' AS kind FROM posts WHERE OwnerUserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate, 'comment' FROM comments WHERE UserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate, 'vote' FROM votes WHERE UserId IS NOT NULL
)
SELECT user_id, kind AS activity_type, timezone('UTC', min(t)) AS first_activity_date FROM act GROUP BY user_id, kind
