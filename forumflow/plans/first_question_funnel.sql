-- Per signup month: users who asked, got an answer, accepted one, and asked again.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
), cu AS (
    SELECT Id, CreationDate FROM users
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST, CASE WHEN regexp_full_match(trim(Reputation), '[+-]?[0-9]+') THEN TRY_CAST(trim(Reputation) AS BIGINT) END DESC NULLS LAST, Views DESC NULLS LAST, CreationDate DESC NULLS LAST) = 1
), q AS (
    SELECT Id, OwnerUserId, AcceptedAnswerId, count(*) OVER (PARTITION BY OwnerUserId) AS n FROM cur
    WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS BIGINT) END = 1 AND OwnerUserId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY OwnerUserId ORDER BY CreationDate, Id) = 1
), a AS (
    SELECT Id, CASE WHEN regexp_full_match(trim(decode(ParentId)), '[+-]?[0-9]+') THEN TRY_CAST(trim(decode(ParentId)) AS BIGINT) END AS qid FROM cur WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS BIGINT) END = 2
), f AS (
    SELECT q.Id, any_value(q.OwnerUserId) AS user_id, any_value(q.n) > 1 AS again, count(a.Id) > 0 AS answered, coalesce(bool_or(a.Id = q.AcceptedAnswerId), false) AS accepted
    FROM q LEFT JOIN a ON a.qid = q.Id GROUP BY q.Id
)
SELECT date_trunc('month', timezone('UTC', cu.CreationDate)) AS cohort_month, count(*) AS users, count(f.Id) AS asked,
       count(*) FILTER (WHERE answered) AS answered, count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE again) AS asked_again,
       count(*) FILTER (WHERE answered AND again) AS answered_asked_again
FROM cu LEFT JOIN f ON f.user_id = cu.Id GROUP BY 1
