-- Per post type: posts, mean velocity and dense rank.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
),
p AS (SELECT CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END AS post_type_id,
             (epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00') // 1000000) - (epoch_us(CreationDate) // 1000000) AS secs,
             CAST(COALESCE(ViewCount, 0) AS HUGEINT) + 10 * COALESCE(AnswerCount, 0) + 5 * COALESCE(Score, 0) AS pts
      FROM cur),
v AS (SELECT post_type_id, CASE WHEN secs > 0 THEN CAST(pts AS DOUBLE) * 3600.0 / secs ELSE 0 END AS velocity
      FROM p WHERE post_type_id BETWEEN 1 AND 8),
g AS (SELECT post_type_id, count(*) AS posts, avg(velocity) AS avg_velocity FROM v GROUP BY 1)
SELECT post_type_id,
       ['Question', 'Answer', 'Wiki', 'TagWikiExcerpt', 'TagWiki', 'ModeratorNomination', 'WikiPlaceholder', 'PrivilegeWiki'][post_type_id] AS postType,
       posts, avg_velocity, CAST(dense_rank() OVER (ORDER BY avg_velocity DESC) AS INTEGER) AS velocity_rank
FROM g
