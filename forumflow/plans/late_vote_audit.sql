-- Votes dated more than two days before the newest vote with a smaller Id.
WITH v AS (SELECT DISTINCT ON (Id) Id, PostId, CreationDate FROM votes),
m AS (SELECT *, max(CreationDate) OVER (ORDER BY Id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hm FROM v)
SELECT Id AS vote_id, PostId AS post_id, timezone('UTC', CreationDate) AS created, timezone('UTC', hm) AS high_mark,
       CAST(date_diff('day', CAST(timezone('UTC', CreationDate) AS DATE), CAST(timezone('UTC', hm) AS DATE)) AS INTEGER) AS days_late
FROM m WHERE CreationDate < hm - INTERVAL 2 DAY
