-- Per voted post: votes by type, bounty offered and net votes.
WITH v AS (SELECT DISTINCT ON (Id) * FROM votes)
SELECT PostId AS post_id, count(*) FILTER (WHERE VoteTypeId = 2) AS up, count(*) FILTER (WHERE VoteTypeId = 3) AS down,
       count(*) FILTER (WHERE VoteTypeId = 5) AS favorites,
       CAST(coalesce(sum(coalesce(BountyAmount, 0)) FILTER (WHERE VoteTypeId = 8), 0) AS BIGINT) AS bounty_offered,
       count(*) FILTER (WHERE VoteTypeId NOT IN (2, 3, 5, 8)) AS other,
       count(*) FILTER (WHERE VoteTypeId = 2) - count(*) FILTER (WHERE VoteTypeId = 3) AS net
FROM v GROUP BY 1
