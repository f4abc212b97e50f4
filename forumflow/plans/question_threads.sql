-- Each question with its comments, and its answers with theirs.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST,
                                                   Title DESC NULLS LAST, Body DESC NULLS LAST, ParentId DESC NULLS LAST) = 1
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END AS type,
           CASE WHEN regexp_full_match(trim(decode(ParentId)), '[+-]?[0-9]+') THEN TRY_CAST(trim(decode(ParentId)) AS BIGINT) END AS parent
    FROM cur
),
remarks AS (
    SELECT PostId, list({'comment_id': Id, 'user_id': UserId, 'text': decode(Text)} ORDER BY CreationDate, Id) AS comments
    FROM (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY Id) = 1) GROUP BY PostId
),
q AS (SELECT * FROM typed LEFT JOIN remarks ON PostId = Id WHERE type = 1),
a AS (
    SELECT q.Id AS question_id,
           list({'answer_id': a.Id, 'accepted': coalesce(a.Id = q.AcceptedAnswerId, false), 'score': a.Score, 'body': decode(a.Body),
                 'comments': coalesce(r.comments, [])}
                ORDER BY coalesce(a.Id = q.AcceptedAnswerId, false) DESC, a.Score DESC, a.Id) AS answers
    FROM typed a JOIN q ON a.type = 2 AND a.parent = q.Id LEFT JOIN remarks r ON r.PostId = a.Id GROUP BY q.Id
)
SELECT q.Id AS question_id, Title AS title, decode(Body) AS body, coalesce(comments, []) AS comments, coalesce(answers, []) AS answers
FROM q LEFT JOIN a ON a.question_id = q.Id
