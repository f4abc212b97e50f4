-- Question engagement per tag, posting day and owner location.
WITH velocity AS (
    WITH cur AS (
        SELECT * FROM posts
        QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                       Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
    ), q AS (
        SELECT Id, Title, Tags, CreationDate, ViewCount, AnswerCount, Score, OwnerUserId,
               (epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00') // 1000000) - (epoch_us(CreationDate) // 1000000) AS secs,
               CAST(COALESCE(ViewCount, 0) AS HUGEINT) + 10 * COALESCE(AnswerCount, 0) + 5 * COALESCE(Score, 0) AS pts
        FROM cur
        WHERE CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END = 1
    ), h AS (
        SELECT *, (2 * 1000000 * secs + 3600) // 7200 AS hmicro FROM q WHERE secs > 0
    )
    SELECT Id AS question_id, Title, Tags, timezone('UTC', CreationDate) AS CreationDate,
           CAST(((hmicro + 5000) // 10000) * 0.01 AS DECIMAL(24, 2)) AS hours_old,
           ViewCount, AnswerCount, Score,
           CAST(((200 * 1000000 * pts + hmicro) // (2 * hmicro)) * 0.01 AS DECIMAL(19, 2)) AS engagement_velocity_score, OwnerUserId
    FROM h
    WHERE hmicro > 0 AND pts > 0
), cu AS (
    SELECT * FROM users
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST,
                                                   CASE WHEN regexp_full_match(trim(Reputation), '[+-]?[0-9]+') THEN TRY_CAST(trim(Reputation) AS BIGINT) END DESC NULLS LAST, Views DESC NULLS LAST) = 1
),
t AS (SELECT unnest(list_distinct(list_filter(string_split(coalesce(v.Tags, ''), '|'), lambda x: x <> ''))) AS tag,
             CAST(v.CreationDate AS DATE) AS day, cu.Location AS location, v.ViewCount, v.AnswerCount, v.engagement_velocity_score
      FROM velocity v LEFT JOIN cu ON cu.Id = v.OwnerUserId)
SELECT tag, day, location, count(*) AS questions, CAST(sum(coalesce(ViewCount, 0)) AS BIGINT) AS total_views,
       CAST(sum(coalesce(AnswerCount, 0)) AS BIGINT) AS total_answers, avg(CAST(engagement_velocity_score AS DOUBLE)) AS avg_velocity_score
FROM t GROUP BY 1, 2, 3
