-- Each user's earliest activity and its kind (ties: post, comment, vote).
WITH act AS (
    SELECT OwnerUserId AS user_id, CreationDate AS t, 'post' AS kind FROM posts WHERE OwnerUserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate, 'comment' FROM comments WHERE UserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate, 'vote' FROM votes WHERE UserId IS NOT NULL
)
SELECT user_id, timezone('UTC', t) AS first_activity_date, kind AS first_activity_type FROM act
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY t, CASE kind WHEN 'post' THEN 0 WHEN 'comment' THEN 1 ELSE 2 END) = 1
