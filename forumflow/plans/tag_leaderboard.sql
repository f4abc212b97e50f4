-- The 20 tags with the highest mean answer count, with a 10..100 bubble size.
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
, tokens AS (
    SELECT unnest(string_split(Tags, '|')) AS tag, AnswerCount, Score, engagement_velocity_score FROM velocity
    WHERE Tags IS NOT NULL
), metrics AS (
    SELECT tag, avg(AnswerCount) AS avg_answercount, avg(Score) AS avg_score,
           CAST((((2 * sum(CAST(engagement_velocity_score * 100 AS HUGEINT)) * 10000 + count(*)) // (2 * count(*))) + 5000) // 10000 * 0.01 AS DECIMAL(20, 2)) AS v
    FROM tokens GROUP BY tag
), top AS (
    SELECT * FROM metrics ORDER BY avg_answercount DESC NULLS LAST, tag LIMIT 20
)
SELECT tag, avg_answercount, avg_score, v AS avg_engagement_velocity_score,
       CASE WHEN max(v) OVER () > min(v) OVER ()
            THEN 10 + 90 * CAST(v - min(v) OVER () AS DOUBLE) / CAST(max(v) OVER () - min(v) OVER () AS DOUBLE)
            ELSE 50 END AS bubble_size
FROM top
