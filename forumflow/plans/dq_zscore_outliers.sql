-- Questions whose rounded velocity is more than 3 sample deviations from the mean.
WITH velocity AS (
    WITH cur AS (
        SELECT * FROM posts
        QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                       Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
    ), q AS (
        SELECT Id, Title, Tags, CreationDate, ViewCount, AnswerCount, Score,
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
           CAST(((200 * 1000000 * pts + hmicro) // (2 * hmicro)) * 0.01 AS DECIMAL(19, 2)) AS engagement_velocity_score
    FROM h
    WHERE hmicro > 0 AND pts > 0
)
, stats AS (SELECT avg(CAST(engagement_velocity_score AS DOUBLE)) AS m,
                   stddev_samp(CAST(engagement_velocity_score AS DOUBLE)) AS s FROM velocity)
SELECT question_id, engagement_velocity_score, (CAST(engagement_velocity_score AS DOUBLE) - m) / s AS z_score
FROM velocity, stats
WHERE s > 0 AND abs((CAST(engagement_velocity_score AS DOUBLE) - m) / s) > 3
