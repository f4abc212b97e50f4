-- Share of each signup-week cohort active in weeks 0-12 since signup.
WITH cu AS (
    SELECT * FROM users
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST,
                                                   CASE WHEN regexp_full_match(trim(Reputation), '[+-]?[0-9]+') THEN TRY_CAST(trim(Reputation) AS BIGINT) END DESC NULLS LAST, Views DESC NULLS LAST) = 1
), act AS (
    SELECT OwnerUserId AS user_id, CreationDate AS t, 'post' AS kind FROM posts WHERE OwnerUserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate, 'comment' FROM comments WHERE UserId IS NOT NULL
    UNION ALL SELECT UserId, CreationDate, 'vote' FROM votes WHERE UserId IS NOT NULL
),
su AS (SELECT Id AS user_id, CAST(timezone('UTC', CreationDate) AS DATE) AS sday, CAST(date_trunc('week', timezone('UTC', CreationDate)) AS DATE) AS cohort_week
       FROM cu WHERE CreationDate IS NOT NULL),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM su GROUP BY 1),
wk AS (SELECT DISTINCT su.user_id, su.cohort_week, CAST(floor(date_diff('day', su.sday, CAST(timezone('UTC', a.t) AS DATE)) / 7) AS INTEGER) AS week_number
       FROM act a JOIN su ON a.user_id = su.user_id)
SELECT wk.cohort_week, week_number, cohort_size, count(*) AS active_users, count(*) / cohort_size AS retention
FROM wk JOIN sizes USING (cohort_week) WHERE week_number BETWEEN 0 AND 12 GROUP BY 1, 2, 3
