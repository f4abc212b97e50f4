-- Rows loaded per table for calendar year 2008; users, badges and links whole.
SELECT 'posts' AS table_name, count(*) AS rows_written FROM posts WHERE year(timezone('UTC', CreationDate)) = 2008
UNION ALL
SELECT 'users', count(*) FROM users
UNION ALL
SELECT 'comments' AS table_name, count(*) AS rows_written FROM comments WHERE year(timezone('UTC', CreationDate)) = 2008
UNION ALL
SELECT 'votes' AS table_name, count(*) AS rows_written FROM votes WHERE year(timezone('UTC', CreationDate)) = 2008
UNION ALL
SELECT 'badges', count(*) FROM badges
UNION ALL
SELECT 'postlinks', count(*) FROM postlinks
UNION ALL
SELECT 'posthistory', count(*) FROM posthistory WHERE year(make_timestamp((CreationDate - ((CreationDate % 1000) + 1000) % 1000) // 1000)) = 2008
