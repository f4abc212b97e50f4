-- Per author and month: votes on their posts, and the net score so far.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
), v AS (SELECT DISTINCT Id, PostId, VoteTypeId, CreationDate FROM votes), m AS (
    SELECT cur.OwnerUserId AS user_id, date_trunc('month', timezone('UTC', v.CreationDate)) AS month,
           count(*) FILTER (WHERE VoteTypeId = 2) AS up, count(*) FILTER (WHERE VoteTypeId = 3) AS down,
           count(*) FILTER (WHERE VoteTypeId = 1) AS accepted, count(DISTINCT v.PostId) AS posts
    FROM v JOIN cur ON cur.Id = v.PostId WHERE cur.OwnerUserId IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(sum(up - down) OVER (PARTITION BY user_id ORDER BY month) AS BIGINT) AS net_to_date FROM m
