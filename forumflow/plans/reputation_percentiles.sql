-- Exact nearest-rank reputation percentiles over latest user rows.
WITH cu AS (
    SELECT * FROM users
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST,
                                                   CASE WHEN regexp_full_match(trim(Reputation), '[+-]?[0-9]+') THEN TRY_CAST(trim(Reputation) AS BIGINT) END DESC NULLS LAST, Views DESC NULLS LAST) = 1
),
r AS (SELECT CASE WHEN regexp_full_match(trim(Reputation), '[+-]?[0-9]+') THEN TRY_CAST(trim(Reputation) AS BIGINT) END AS rep FROM cu),
v AS (SELECT rep, row_number() OVER (ORDER BY rep) AS rk, count(*) OVER () AS n FROM r WHERE rep IS NOT NULL)
SELECT CAST((SELECT count(*) FROM r WHERE rep IS NOT NULL) AS BIGINT) AS users,
       CAST((SELECT count(*) FROM r WHERE rep IS NULL) AS BIGINT) AS unreadable,
       (SELECT min(rep) FROM v WHERE rk >= ceil(0.5 * n)) AS p50,
       (SELECT min(rep) FROM v WHERE rk >= ceil(0.9 * n)) AS p90,
       (SELECT min(rep) FROM v WHERE rk >= ceil(0.99 * n)) AS p99,
       (SELECT max(rep) FROM v) AS max_reputation
