-- Rows and nulls per checked key column.
SELECT 'posts' AS table_name, 'Id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Id IS NULL) AS nulls FROM posts
UNION ALL
SELECT 'posts' AS table_name, 'OwnerUserId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE OwnerUserId IS NULL) AS nulls FROM posts
UNION ALL
SELECT 'posts' AS table_name, 'AcceptedAnswerId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE AcceptedAnswerId IS NULL) AS nulls FROM posts
UNION ALL
SELECT 'users' AS table_name, 'Id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Id IS NULL) AS nulls FROM users
UNION ALL
SELECT 'comments' AS table_name, 'Id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Id IS NULL) AS nulls FROM comments
UNION ALL
SELECT 'comments' AS table_name, 'PostId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PostId IS NULL) AS nulls FROM comments
UNION ALL
SELECT 'comments' AS table_name, 'UserId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE UserId IS NULL) AS nulls FROM comments
UNION ALL
SELECT 'votes' AS table_name, 'Id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Id IS NULL) AS nulls FROM votes
UNION ALL
SELECT 'votes' AS table_name, 'PostId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PostId IS NULL) AS nulls FROM votes
UNION ALL
SELECT 'votes' AS table_name, 'UserId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE UserId IS NULL) AS nulls FROM votes
UNION ALL
SELECT 'badges' AS table_name, 'Id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Id IS NULL) AS nulls FROM badges
UNION ALL
SELECT 'badges' AS table_name, 'UserId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE UserId IS NULL) AS nulls FROM badges
UNION ALL
SELECT 'postlinks' AS table_name, 'Id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Id IS NULL) AS nulls FROM postlinks
UNION ALL
SELECT 'postlinks' AS table_name, 'PostId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PostId IS NULL) AS nulls FROM postlinks
UNION ALL
SELECT 'postlinks' AS table_name, 'RelatedPostId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE RelatedPostId IS NULL) AS nulls FROM postlinks
UNION ALL
SELECT 'posthistory' AS table_name, 'Id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Id IS NULL) AS nulls FROM posthistory
UNION ALL
SELECT 'posthistory' AS table_name, 'PostId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PostId IS NULL) AS nulls FROM posthistory
UNION ALL
SELECT 'posthistory' AS table_name, 'UserId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE UserId IS NULL) AS nulls FROM posthistory
