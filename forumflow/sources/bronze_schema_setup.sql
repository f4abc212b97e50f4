-- Declared bronze columns: source columns in order, binary as string, history time as timestamp, posts plus post_type_id.
WITH cols AS (
    SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
           CASE
               WHEN table_name = 'posthistory' AND column_name = 'CreationDate' THEN 'timestamp'
               WHEN data_type = 'BLOB' OR data_type = 'VARCHAR' THEN 'string'
               WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
               WHEN data_type = 'INTEGER' THEN 'int'
               ELSE lower(data_type)
           END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('posts', 'users', 'comments', 'votes', 'badges', 'postlinks', 'posthistory')
)
SELECT * FROM cols
UNION ALL
SELECT 'posts', CAST(max(position) + 1 AS INTEGER), 'post_type_id', 'int' FROM cols WHERE table_name = 'posts'
