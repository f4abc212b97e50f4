-- Per normalized location: users and raw spellings.
WITH cu AS (
    SELECT * FROM users
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST,
                                                   CASE WHEN regexp_full_match(trim(Reputation), '[+-]?[0-9]+') THEN TRY_CAST(trim(Reputation) AS BIGINT) END DESC NULLS LAST, Views DESC NULLS LAST) = 1
)
SELECT nullif(lower(regexp_replace(trim(Location), ' +', ' ', 'g')), '') AS segment, count(*) AS users,
       count(DISTINCT Location) AS spellings
FROM cu GROUP BY 1
