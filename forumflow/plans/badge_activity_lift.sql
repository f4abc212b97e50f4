-- Per badge: activity of its holders in the 30 days after each award against the 30 days before.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
), activity AS (
    SELECT OwnerUserId AS user_id, CAST(timezone('UTC', CreationDate) AS DATE) AS day FROM cur WHERE OwnerUserId IS NOT NULL
    UNION ALL SELECT user_id, day FROM (SELECT DISTINCT Id, UserId AS user_id, CAST(timezone('UTC', CreationDate) AS DATE) AS day FROM comments WHERE UserId IS NOT NULL)
    UNION ALL SELECT user_id, day FROM (SELECT DISTINCT Id, UserId AS user_id, CAST(timezone('UTC', CreationDate) AS DATE) AS day FROM votes WHERE UserId IS NOT NULL)
), awards AS (
    SELECT DISTINCT Id, UserId AS user_id, Name AS name, CAST(timezone('UTC', Date) AS DATE) AS day FROM badges
    WHERE CAST(timezone('UTC', Date) AS DATE) + 30 < DATE '2024-01-01'
), counted AS (
    SELECT a.Id, any_value(a.name) AS name, any_value(a.user_id) AS user_id,
           count(*) FILTER (WHERE x.day - a.day BETWEEN -30 AND -1) AS before, count(*) FILTER (WHERE x.day - a.day BETWEEN 1 AND 30) AS after
    FROM awards a LEFT JOIN activity x ON x.user_id = a.user_id GROUP BY a.Id
)
SELECT name, count(*) AS awards, count(DISTINCT user_id) AS holders, CAST(sum(before) AS BIGINT) AS before, CAST(sum(after) AS BIGINT) AS after,
       CASE WHEN sum(before) > 0 THEN sum(after) / sum(before) END AS lift
FROM counted GROUP BY name
