-- Per tag, the five users with the most answers to its questions.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
), qt AS (
    SELECT Id, CreationDate, AcceptedAnswerId, ClosedDate, AnswerCount,
           list_distinct(list_filter(string_split(coalesce(Tags, ''), '|'), lambda t: t <> '')) AS tags
    FROM cur WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END = 1
),
a AS (SELECT CASE WHEN regexp_full_match(trim(decode(ParentId)), '[+-]?[0-9]+') THEN TRY_CAST(trim(decode(ParentId)) AS BIGINT) END AS qid, OwnerUserId AS user_id FROM cur WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END = 2 AND OwnerUserId IS NOT NULL),
c AS (SELECT unnest(qt.tags) AS tag, a.user_id FROM a JOIN qt ON a.qid = qt.Id),
n AS (SELECT tag, user_id, count(*) AS answers FROM c GROUP BY 1, 2)
SELECT tag, CAST(rank AS INTEGER) AS rank, user_id, answers FROM (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY answers DESC, user_id) AS rank FROM n) WHERE rank <= 5
