-- Per question: answers, time to the first answer and to the accepted answer.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
),
q AS (SELECT Id, CreationDate, AcceptedAnswerId FROM cur WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END = 1),
a AS (SELECT Id AS aid, CASE WHEN regexp_full_match(trim(decode(ParentId)), '[+-]?[0-9]+') THEN TRY_CAST(trim(decode(ParentId)) AS BIGINT) END AS qid, CreationDate AS at FROM cur WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END = 2),
j AS (SELECT q.Id, any_value(q.CreationDate) AS qt, count(a.aid) AS answers, min(a.at) AS first_at,
             max(CASE WHEN a.aid = q.AcceptedAnswerId THEN a.aid END) AS acc_id,
             max(CASE WHEN a.aid = q.AcceptedAnswerId THEN a.at END) AS acc_at
      FROM q LEFT JOIN a ON a.qid = q.Id GROUP BY q.Id)
SELECT Id AS question_id, answers, timezone('UTC', first_at) AS first_answer_at,
       (epoch_us(first_at) - epoch_us(qt)) / 3600000000.0 AS hours_to_first_answer,
       acc_id AS accepted_answer_id, (epoch_us(acc_at) - epoch_us(qt)) / 3600000000.0 AS hours_to_accepted
FROM j
