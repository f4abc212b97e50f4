-- Per relation: child rows with a reference and those naming no parent.
SELECT 'posts.OwnerUserId' AS relation, count(*) AS checked, count(*) FILTER (WHERE (OwnerUserId) IS NULL OR (OwnerUserId) NOT IN (SELECT Id FROM users WHERE Id IS NOT NULL)) AS orphans FROM posts WHERE OwnerUserId IS NOT NULL
UNION ALL
SELECT 'posts.LastEditorUserId' AS relation, count(*) AS checked, count(*) FILTER (WHERE (LastEditorUserId) IS NULL OR (LastEditorUserId) NOT IN (SELECT Id FROM users WHERE Id IS NOT NULL)) AS orphans FROM posts WHERE LastEditorUserId IS NOT NULL
UNION ALL
SELECT 'comments.UserId' AS relation, count(*) AS checked, count(*) FILTER (WHERE (UserId) IS NULL OR (UserId) NOT IN (SELECT Id FROM users WHERE Id IS NOT NULL)) AS orphans FROM comments WHERE UserId IS NOT NULL
UNION ALL
SELECT 'votes.UserId' AS relation, count(*) AS checked, count(*) FILTER (WHERE (UserId) IS NULL OR (UserId) NOT IN (SELECT Id FROM users WHERE Id IS NOT NULL)) AS orphans FROM votes WHERE UserId IS NOT NULL
UNION ALL
SELECT 'badges.UserId' AS relation, count(*) AS checked, count(*) FILTER (WHERE (UserId) IS NULL OR (UserId) NOT IN (SELECT Id FROM users WHERE Id IS NOT NULL)) AS orphans FROM badges WHERE UserId IS NOT NULL
UNION ALL
SELECT 'posthistory.UserId' AS relation, count(*) AS checked, count(*) FILTER (WHERE (UserId) IS NULL OR (UserId) NOT IN (SELECT Id FROM users WHERE Id IS NOT NULL)) AS orphans FROM posthistory WHERE UserId IS NOT NULL
UNION ALL
SELECT 'posts.AcceptedAnswerId' AS relation, count(*) AS checked, count(*) FILTER (WHERE (AcceptedAnswerId) IS NULL OR (AcceptedAnswerId) NOT IN (SELECT Id FROM posts WHERE Id IS NOT NULL)) AS orphans FROM posts WHERE AcceptedAnswerId IS NOT NULL
UNION ALL
SELECT 'posts.ParentId' AS relation, count(*) AS checked, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(decode(ParentId)), '[+-]?[0-9]+') THEN TRY_CAST(trim(decode(ParentId)) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(decode(ParentId)), '[+-]?[0-9]+') THEN TRY_CAST(trim(decode(ParentId)) AS BIGINT) END) NOT IN (SELECT Id FROM posts WHERE Id IS NOT NULL)) AS orphans FROM posts WHERE ParentId IS NOT NULL
UNION ALL
SELECT 'comments.PostId' AS relation, count(*) AS checked, count(*) FILTER (WHERE (PostId) IS NULL OR (PostId) NOT IN (SELECT Id FROM posts WHERE Id IS NOT NULL)) AS orphans FROM comments WHERE PostId IS NOT NULL
UNION ALL
SELECT 'votes.PostId' AS relation, count(*) AS checked, count(*) FILTER (WHERE (PostId) IS NULL OR (PostId) NOT IN (SELECT Id FROM posts WHERE Id IS NOT NULL)) AS orphans FROM votes WHERE PostId IS NOT NULL
UNION ALL
SELECT 'postlinks.PostId' AS relation, count(*) AS checked, count(*) FILTER (WHERE (PostId) IS NULL OR (PostId) NOT IN (SELECT Id FROM posts WHERE Id IS NOT NULL)) AS orphans FROM postlinks WHERE PostId IS NOT NULL
UNION ALL
SELECT 'postlinks.RelatedPostId' AS relation, count(*) AS checked, count(*) FILTER (WHERE (RelatedPostId) IS NULL OR (RelatedPostId) NOT IN (SELECT Id FROM posts WHERE Id IS NOT NULL)) AS orphans FROM postlinks WHERE RelatedPostId IS NOT NULL
UNION ALL
SELECT 'posthistory.PostId' AS relation, count(*) AS checked, count(*) FILTER (WHERE (PostId) IS NULL OR (PostId) NOT IN (SELECT Id FROM posts WHERE Id IS NOT NULL)) AS orphans FROM posthistory WHERE PostId IS NOT NULL
