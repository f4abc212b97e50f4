-- Posts drawing at least 0.1% of all distinct votes, with exact counts.
WITH v AS (SELECT DISTINCT Id, PostId FROM votes), total AS (SELECT count(DISTINCT Id) AS n FROM votes),
c AS (SELECT PostId AS post_id, count(*) AS votes_estimate FROM v GROUP BY 1)
SELECT post_id, votes_estimate, votes_estimate / n AS share FROM c, total WHERE votes_estimate >= 0.001 * n
