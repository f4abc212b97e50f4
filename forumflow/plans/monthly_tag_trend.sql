-- Per tag and month: questions with the tag and their share of the month.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
), qt AS (
    SELECT Id, CreationDate, AcceptedAnswerId, ClosedDate, AnswerCount,
           list_distinct(list_filter(string_split(coalesce(Tags, ''), '|'), lambda t: t <> '')) AS tags
    FROM cur WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END = 1
),
m AS (SELECT date_trunc('month', timezone('UTC', CreationDate)) AS month, count(*) AS mq FROM qt GROUP BY 1),
t AS (SELECT unnest(tags) AS tag, date_trunc('month', timezone('UTC', CreationDate)) AS month FROM qt)
SELECT tag, month, count(*) AS questions, count(*) / any_value(mq) AS share FROM t JOIN m USING (month) GROUP BY 1, 2
