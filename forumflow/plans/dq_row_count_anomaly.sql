-- Daily vote counts, zero-filled, flagged beyond 3 deviations of the previous 28 days.
WITH d AS (SELECT CAST(timezone('UTC', CreationDate) AS DATE) AS day, count(*) AS n FROM votes GROUP BY 1),
span AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT span.day, CAST(coalesce(d.n, 0) AS BIGINT) AS rows FROM span LEFT JOIN d USING (day)),
w AS (
    SELECT day, rows,
           count(*) OVER p AS k, sum(CAST(rows AS HUGEINT)) OVER p AS s1, sum(CAST(rows AS HUGEINT) * rows) OVER p AS s2
    FROM f WINDOW p AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT day, rows,
       CASE WHEN k = 28 THEN CAST(s1 AS DOUBLE) / 28 END AS prev_mean,
       CASE WHEN k = 28 THEN sqrt(CAST(28 * s2 - s1 * s1 AS DOUBLE) / (28 * 27)) END AS prev_sd,
       coalesce(k = 28 AND 28 * s2 - s1 * s1 > 0 AND (28 * rows - s1) * (28 * rows - s1) * 27 > 9 * 28 * (28 * s2 - s1 * s1), false) AS anomaly
FROM w
