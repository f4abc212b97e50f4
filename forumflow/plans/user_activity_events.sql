-- One row per post, comment and vote with a known user.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
)
SELECT 'post' AS activity_type, Id AS source_id, OwnerUserId AS user_id, timezone('UTC', CreationDate) AS activity_time FROM cur WHERE OwnerUserId IS NOT NULL
UNION ALL SELECT DISTINCT 'comment', Id, UserId, timezone('UTC', CreationDate) FROM comments WHERE UserId IS NOT NULL
UNION ALL SELECT DISTINCT 'vote', Id, UserId, timezone('UTC', CreationDate) FROM votes WHERE UserId IS NOT NULL
