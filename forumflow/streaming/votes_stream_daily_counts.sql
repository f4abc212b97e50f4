-- Per post and UTC day: distinct votes, up votes and down votes.
WITH v AS (SELECT DISTINCT ON (Id) * FROM votes)
SELECT PostId AS post_id, CAST(timezone('UTC', CreationDate) AS DATE) AS day, count(*) AS votes,
       count(*) FILTER (WHERE VoteTypeId = 2) AS up, count(*) FILTER (WHERE VoteTypeId = 3) AS down
FROM v GROUP BY 1, 2
