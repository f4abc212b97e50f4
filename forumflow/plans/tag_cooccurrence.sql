-- Per unordered pair of distinct tags, the questions carrying both.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
), qt AS (
    SELECT Id, CreationDate, AcceptedAnswerId, ClosedDate, AnswerCount,
           list_distinct(list_filter(string_split(coalesce(Tags, ''), '|'), lambda t: t <> '')) AS tags
    FROM cur WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END = 1
),
t AS (SELECT Id, unnest(tags) AS tag FROM qt)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
FROM t a JOIN t b ON a.Id = b.Id AND a.tag < b.tag GROUP BY 1, 2
