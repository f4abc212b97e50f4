-- Posts joined by duplicate links, clustered by reachability.
WITH RECURSIVE e AS (
    SELECT DISTINCT PostId AS a, RelatedPostId AS b FROM postlinks WHERE LinkTypeId = 3 AND PostId <> RelatedPostId
    UNION SELECT DISTINCT RelatedPostId, PostId FROM postlinks WHERE LinkTypeId = 3 AND PostId <> RelatedPostId
), reach(node, other) AS (
    SELECT a, a FROM e
    UNION
    SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other
), c AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT node AS post_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
