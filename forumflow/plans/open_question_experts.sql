-- For each recent question without an answer, the five users with the most answers on its tags within a year.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END AS type,
           CASE WHEN regexp_full_match(trim(decode(ParentId)), '[+-]?[0-9]+') THEN TRY_CAST(trim(decode(ParentId)) AS BIGINT) END AS parent
    FROM cur
),
known AS (SELECT * FROM typed WHERE CreationDate < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
tagged AS (
    SELECT DISTINCT Id, tag FROM (SELECT Id, unnest(string_split(Tags, '|')) AS tag FROM known WHERE type = 1) WHERE tag <> ''
),
a AS (SELECT * FROM known WHERE type = 2),
waiting AS (
    SELECT Id, OwnerUserId FROM known q
    WHERE type = 1 AND ClosedDate IS NULL AND CreationDate >= TIMESTAMPTZ '2024-01-01 00:00:00+00' - INTERVAL 90 DAY
      AND NOT EXISTS (FROM a WHERE a.parent = q.Id)
),
scores AS (
    SELECT w.Id AS question_id, a.OwnerUserId AS user_id, count(*) AS score
    FROM waiting w JOIN tagged own ON own.Id = w.Id JOIN tagged other ON other.tag = own.tag JOIN a ON a.parent = other.Id
    WHERE a.CreationDate >= TIMESTAMPTZ '2024-01-01 00:00:00+00' - INTERVAL 365 DAY
      AND a.OwnerUserId <> -1 AND a.OwnerUserId IS DISTINCT FROM w.OwnerUserId
    GROUP BY 1, 2
)
SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, user_id) AS INTEGER) AS rank, user_id, score
FROM scores QUALIFY rank <= 5
