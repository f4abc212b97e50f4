-- Per 7-day window sliding by a day, the ten posts with the most up votes.
WITH v AS (SELECT DISTINCT ON (Id) PostId, timezone('UTC', CreationDate) AS t FROM votes WHERE VoteTypeId = 2),
w AS (SELECT PostId, date_trunc('day', t) - to_days(k) AS ws FROM v, range(0, 7) r(k)),
c AS (SELECT ws, PostId, count(*) AS up_votes FROM w GROUP BY 1, 2)
SELECT ws AS window_start, CAST(rank AS INTEGER) AS rank, ws + INTERVAL 7 DAY AS window_end, PostId AS post_id, up_votes FROM (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY up_votes DESC, PostId) AS rank FROM c) WHERE rank <= 10
