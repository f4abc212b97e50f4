-- Per post: stored comment counter against comments present.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
),
c AS (SELECT PostId, count(DISTINCT Id) AS counted, count(DISTINCT UserId) AS commenters FROM comments GROUP BY 1)
SELECT cur.Id AS post_id, CAST(CommentCount AS INTEGER) AS stored, coalesce(counted, 0) AS counted,
       coalesce(commenters, 0) AS commenters, CommentCount - coalesce(counted, 0) AS diff
FROM cur LEFT JOIN c ON c.PostId = cur.Id
