-- Per post with bounty votes: starts, amounts, closes and first and last day.
WITH v AS (SELECT DISTINCT ON (Id) * FROM votes WHERE VoteTypeId IN (8, 9))
SELECT PostId AS post_id, count(*) FILTER (WHERE VoteTypeId = 8) AS started,
       CAST(coalesce(sum(coalesce(BountyAmount, 0)) FILTER (WHERE VoteTypeId = 8), 0) AS BIGINT) AS offered,
       count(*) FILTER (WHERE VoteTypeId = 9) AS closed,
       CAST(coalesce(sum(coalesce(BountyAmount, 0)) FILTER (WHERE VoteTypeId = 9), 0) AS BIGINT) AS closed_amount,
       min(CAST(timezone('UTC', CreationDate) AS DATE)) AS first_day, max(CAST(timezone('UTC', CreationDate) AS DATE)) AS last_day
FROM v GROUP BY 1
