-- Each question with what its asker had done strictly before asking it.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END AS type,
           CASE WHEN regexp_full_match(trim(decode(ParentId)), '[+-]?[0-9]+') THEN TRY_CAST(trim(decode(ParentId)) AS BIGINT) END AS parent
    FROM cur
),
q AS (SELECT Id, OwnerUserId AS u, CreationDate AS asked FROM typed WHERE type = 1 AND OwnerUserId IS NOT NULL),
accepted AS (SELECT PostId, min(CreationDate) AS day FROM votes WHERE VoteTypeId = 1 GROUP BY 1),
done AS (
    SELECT u, asked AS done_at, 'q' AS kind, NULL AS day FROM q
    UNION ALL SELECT OwnerUserId, CreationDate, 'a', day FROM typed LEFT JOIN accepted ON PostId = Id WHERE type = 2
    UNION ALL SELECT UserId, CreationDate, 'c', NULL FROM (SELECT DISTINCT Id, UserId, CreationDate FROM comments)
    UNION ALL SELECT UserId, Date, 'b', NULL FROM (SELECT DISTINCT Id, UserId, Date FROM badges)
)
SELECT q.Id AS question_id, q.u AS user_id, timezone('UTC', q.asked) AS asked_at,
       count(*) FILTER (kind = 'q') AS questions, count(*) FILTER (kind = 'a') AS answers,
       count(*) FILTER (kind = 'a' AND date_trunc('day', day) < date_trunc('day', q.asked)) AS accepted,
       count(*) FILTER (kind = 'c') AS comments, count(*) FILTER (kind = 'b') AS badges,
       (epoch_us(q.asked) - epoch_us(max(done.done_at) FILTER (kind <> 'b'))) / 3600000000.0 AS hours_since_last
FROM q LEFT JOIN done ON done.u = q.u AND done.done_at < q.asked
GROUP BY q.Id, q.u, q.asked
