-- Child rows dated before their parent post.
WITH pt AS (SELECT Id, min(CreationDate) AS t FROM posts GROUP BY Id)
SELECT 'comments.PostId' AS relation, count(*) AS checked, count(*) FILTER (WHERE c.CreationDate < pt.t) AS early
FROM comments c JOIN pt ON c.PostId = pt.Id
UNION ALL
SELECT 'votes.PostId', count(*), count(*) FILTER (WHERE CAST(timezone('UTC', v.CreationDate) AS DATE) < CAST(timezone('UTC', pt.t) AS DATE))
FROM votes v JOIN pt ON v.PostId = pt.Id
UNION ALL
SELECT 'posts.ParentId', count(*), count(*) FILTER (WHERE a.CreationDate < pt.t)
FROM (SELECT CASE WHEN regexp_full_match(trim(decode(ParentId)), '[+-]?[0-9]+') THEN TRY_CAST(trim(decode(ParentId)) AS BIGINT) END AS pid, CreationDate FROM posts WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END = 2) a JOIN pt ON a.pid = pt.Id
