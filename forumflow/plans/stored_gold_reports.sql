-- Both dashboard reports, one row for each line and measure; the trend is that of 2023.
WITH rate AS (
WITH ranked_users AS (
    SELECT Id, CreationDate,
           row_number() OVER (
               PARTITION BY Id
               ORDER BY LastAccessDate DESC NULLS LAST,
                        CASE WHEN regexp_full_match(trim(Reputation), '[+-]?[0-9]+')
                             THEN TRY_CAST(trim(Reputation) AS BIGINT) END DESC NULLS LAST,
                        Views DESC NULLS LAST) AS rn
    FROM users
), cohorts AS (
    SELECT Id AS user_id,
           date_trunc('month', timezone('UTC', CreationDate)) AS cohort_month,
           timezone('UTC', CreationDate) AS signup_date
    FROM ranked_users WHERE rn = 1
), activity AS (
    SELECT OwnerUserId AS user_id, CreationDate AS t FROM posts WHERE OwnerUserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate FROM comments WHERE UserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate FROM votes WHERE UserId IS NOT NULL
), first_activity AS (
    SELECT user_id, min(timezone('UTC', t)) AS first_t FROM activity GROUP BY user_id
), status AS (
    SELECT c.cohort_month,
           CASE WHEN f.first_t IS NOT NULL
                     AND date_diff('day', CAST(c.signup_date AS DATE), CAST(f.first_t AS DATE)) <= 30
                THEN 1 ELSE 0 END AS activated
    FROM cohorts c LEFT JOIN first_activity f USING (user_id)
)
SELECT cohort_month,
       CAST(count(*) AS BIGINT) AS total_users,
       CAST(sum(activated) AS BIGINT) AS activated_users,
       CAST(((20000 * sum(activated) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(27, 2)) AS activation_rate_pct
FROM status
GROUP BY cohort_month
), trend AS (
    SELECT *, row_number() OVER (ORDER BY cohort_month) AS position FROM rate WHERE year(cohort_month) = 2023
), board AS (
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
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY avg_answercount DESC NULLS LAST, tag) AS position FROM board
)
SELECT 'activation_trend' AS report, CAST(position AS INTEGER) AS position, strftime(cohort_month, '%Y-%m') AS label, measure,
       CAST(CASE measure WHEN 'total_users' THEN total_users ELSE activation_rate_pct END AS DOUBLE) AS value
FROM trend, (VALUES ('total_users'), ('activation_rate_pct')) AS m(measure)
UNION ALL
SELECT 'tag_leaderboard', CAST(position AS INTEGER), tag, measure,
       CAST(CASE measure WHEN 'avg_answercount' THEN avg_answercount WHEN 'avg_score' THEN avg_score
                         WHEN 'bubble_size' THEN bubble_size ELSE avg_engagement_velocity_score END AS DOUBLE)
FROM ranked, (VALUES ('avg_answercount'), ('avg_score'), ('avg_engagement_velocity_score'), ('bubble_size')) AS m(measure)
