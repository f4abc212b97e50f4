-- Per UTC hour: questions, mean answer count and its lift.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
),
q AS (SELECT hour(timezone('UTC', CreationDate)) AS hour, AnswerCount FROM cur WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END = 1)
SELECT CAST(hour AS INTEGER) AS hour, count(*) AS questions, avg(AnswerCount) AS avg_answers,
       avg(AnswerCount) / (SELECT avg(AnswerCount) FROM q) AS lift
FROM q GROUP BY 1
