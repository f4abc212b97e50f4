-- Rows failing an ingest rule, per table and reason.
SELECT * FROM (
SELECT 'posts' AS table_name, 'bad_post_type' AS reason, count(*) AS quarantined FROM posts
WHERE coalesce(CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END NOT BETWEEN 1 AND 8, true)
UNION ALL
SELECT 'users', 'null_signup', count(*) FROM users WHERE CreationDate IS NULL
UNION ALL
SELECT 'posthistory', 'unknown_history_type', count(*) FROM posthistory
WHERE PostHistoryTypeId IS NULL OR PostHistoryTypeId NOT IN (SELECT unnest(range(1, 32)) UNION ALL SELECT unnest(range(33, 39)) UNION ALL SELECT unnest([50, 52, 53, 66]))
) WHERE quarantined > 0
