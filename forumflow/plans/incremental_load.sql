-- Per UTC day of comments: rows and distinct comment Ids.
SELECT CAST(timezone('UTC', CreationDate) AS DATE) AS day, count(*) AS rows, count(DISTINCT Id) AS distinct_ids FROM comments GROUP BY 1
