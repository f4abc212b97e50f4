-- Per tag: questions, unanswered, accepted, closed and closed share.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
), qt AS (
    SELECT Id, CreationDate, AcceptedAnswerId, ClosedDate, AnswerCount,
           list_distinct(list_filter(string_split(coalesce(Tags, ''), '|'), lambda t: t <> '')) AS tags
    FROM cur WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END = 1
),
answered AS (SELECT DISTINCT CASE WHEN regexp_full_match(trim(decode(ParentId)), '[+-]?[0-9]+') THEN TRY_CAST(trim(decode(ParentId)) AS BIGINT) END AS qid FROM cur WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END = 2),
per AS (SELECT unnest(tags) AS tag, Id NOT IN (SELECT qid FROM answered WHERE qid IS NOT NULL) AS unanswered,
               AcceptedAnswerId IS NOT NULL AS accepted, ClosedDate IS NOT NULL AS closed FROM qt)
SELECT tag, count(*) AS questions, count(*) FILTER (WHERE unanswered) AS unanswered,
       count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE closed) AS closed,
       CAST((count(*) FILTER (WHERE closed) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS closed_pct
FROM per GROUP BY tag
