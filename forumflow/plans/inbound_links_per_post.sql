-- Per linked-to post: links, duplicate links and distinct sources.
WITH l AS (SELECT DISTINCT ON (Id) * FROM postlinks)
SELECT RelatedPostId AS post_id, count(*) AS links, count(*) FILTER (WHERE LinkTypeId = 3) AS duplicates,
       count(DISTINCT PostId) AS sources
FROM l GROUP BY 1
