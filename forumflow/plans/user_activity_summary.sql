-- Per user: questions, answers, comments, votes, badges, first and last activity.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
),
ids AS (SELECT DISTINCT Id AS user_id FROM users WHERE Id IS NOT NULL),
p AS (SELECT OwnerUserId AS user_id, count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END = 1) AS q, count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END = 2) AS a,
             min(CreationDate) AS lo, max(CreationDate) AS hi FROM cur WHERE OwnerUserId IS NOT NULL GROUP BY 1),
c AS (SELECT UserId AS user_id, count(DISTINCT Id) AS n, min(CreationDate) AS lo, max(CreationDate) AS hi FROM comments WHERE UserId IS NOT NULL GROUP BY 1),
v AS (SELECT UserId AS user_id, count(DISTINCT Id) AS n, min(CreationDate) AS lo, max(CreationDate) AS hi FROM votes WHERE UserId IS NOT NULL GROUP BY 1),
b AS (SELECT UserId AS user_id, count(DISTINCT Id) AS n FROM badges WHERE UserId IS NOT NULL GROUP BY 1)
SELECT ids.user_id, coalesce(p.q, 0) AS questions, coalesce(p.a, 0) AS answers, coalesce(c.n, 0) AS comments,
       coalesce(v.n, 0) AS votes, coalesce(b.n, 0) AS badges,
       timezone('UTC', least(p.lo, c.lo, v.lo)) AS first_activity, timezone('UTC', greatest(p.hi, c.hi, v.hi)) AS last_activity
FROM ids LEFT JOIN p USING (user_id) LEFT JOIN c USING (user_id) LEFT JOIN v USING (user_id) LEFT JOIN b USING (user_id)
