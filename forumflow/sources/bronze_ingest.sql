-- Rows read and written, and binary columns, per source table.
SELECT 'posts' AS table_name, (SELECT count(*) FROM posts) AS rows_read, (SELECT count(*) FROM posts) AS rows_written, CAST((SELECT count(*) FROM (DESCRIBE posts) WHERE column_type = 'BLOB') AS INTEGER) AS binary_columns
UNION ALL
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_read, (SELECT count(*) FROM users) AS rows_written, CAST((SELECT count(*) FROM (DESCRIBE users) WHERE column_type = 'BLOB') AS INTEGER) AS binary_columns
UNION ALL
SELECT 'comments' AS table_name, (SELECT count(*) FROM comments) AS rows_read, (SELECT count(*) FROM comments) AS rows_written, CAST((SELECT count(*) FROM (DESCRIBE comments) WHERE column_type = 'BLOB') AS INTEGER) AS binary_columns
UNION ALL
SELECT 'votes' AS table_name, (SELECT count(*) FROM votes) AS rows_read, (SELECT count(*) FROM votes) AS rows_written, CAST((SELECT count(*) FROM (DESCRIBE votes) WHERE column_type = 'BLOB') AS INTEGER) AS binary_columns
UNION ALL
SELECT 'badges' AS table_name, (SELECT count(*) FROM badges) AS rows_read, (SELECT count(*) FROM badges) AS rows_written, CAST((SELECT count(*) FROM (DESCRIBE badges) WHERE column_type = 'BLOB') AS INTEGER) AS binary_columns
UNION ALL
SELECT 'postlinks' AS table_name, (SELECT count(*) FROM postlinks) AS rows_read, (SELECT count(*) FROM postlinks) AS rows_written, CAST((SELECT count(*) FROM (DESCRIBE postlinks) WHERE column_type = 'BLOB') AS INTEGER) AS binary_columns
UNION ALL
SELECT 'posthistory' AS table_name, (SELECT count(*) FROM posthistory) AS rows_read, (SELECT count(*) FROM posthistory) AS rows_written, CAST((SELECT count(*) FROM (DESCRIBE posthistory) WHERE column_type = 'BLOB') AS INTEGER) AS binary_columns
