-- Per table: rows, distinct ids, exact repeats and ids with differing versions.
SELECT 'posts' AS table_name, (SELECT count(*) FROM posts) AS rows,
       (SELECT count(DISTINCT Id) FROM posts) AS distinct_ids,
       (SELECT count(*) FROM posts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM posts)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT Id FROM (SELECT DISTINCT * FROM posts) WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) >= 2)) AS conflicting_ids
UNION ALL
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows,
       (SELECT count(DISTINCT Id) FROM users) AS distinct_ids,
       (SELECT count(*) FROM users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT Id FROM (SELECT DISTINCT * FROM users) WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) >= 2)) AS conflicting_ids
UNION ALL
SELECT 'comments' AS table_name, (SELECT count(*) FROM comments) AS rows,
       (SELECT count(DISTINCT Id) FROM comments) AS distinct_ids,
       (SELECT count(*) FROM comments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM comments)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT Id FROM (SELECT DISTINCT * FROM comments) WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) >= 2)) AS conflicting_ids
UNION ALL
SELECT 'votes' AS table_name, (SELECT count(*) FROM votes) AS rows,
       (SELECT count(DISTINCT Id) FROM votes) AS distinct_ids,
       (SELECT count(*) FROM votes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM votes)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT Id FROM (SELECT DISTINCT * FROM votes) WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) >= 2)) AS conflicting_ids
UNION ALL
SELECT 'badges' AS table_name, (SELECT count(*) FROM badges) AS rows,
       (SELECT count(DISTINCT Id) FROM badges) AS distinct_ids,
       (SELECT count(*) FROM badges) - (SELECT count(*) FROM (SELECT DISTINCT * FROM badges)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT Id FROM (SELECT DISTINCT * FROM badges) WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) >= 2)) AS conflicting_ids
UNION ALL
SELECT 'postlinks' AS table_name, (SELECT count(*) FROM postlinks) AS rows,
       (SELECT count(DISTINCT Id) FROM postlinks) AS distinct_ids,
       (SELECT count(*) FROM postlinks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postlinks)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT Id FROM (SELECT DISTINCT * FROM postlinks) WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) >= 2)) AS conflicting_ids
UNION ALL
SELECT 'posthistory' AS table_name, (SELECT count(*) FROM posthistory) AS rows,
       (SELECT count(DISTINCT Id) FROM posthistory) AS distinct_ids,
       (SELECT count(*) FROM posthistory) - (SELECT count(*) FROM (SELECT DISTINCT * FROM posthistory)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT Id FROM (SELECT DISTINCT * FROM posthistory) WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) >= 2)) AS conflicting_ids
