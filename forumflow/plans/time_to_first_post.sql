-- Per location segment: posters and mean hours from signup to first post at or after it.
WITH cu AS (
    SELECT * FROM users
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST,
                                                   CASE WHEN regexp_full_match(trim(Reputation), '[+-]?[0-9]+') THEN TRY_CAST(trim(Reputation) AS BIGINT) END DESC NULLS LAST, Views DESC NULLS LAST) = 1
),
su AS (SELECT Id AS user_id, CreationDate AS signup, nullif(lower(trim(Location)), '') AS segment FROM cu WHERE CreationDate IS NOT NULL),
fp AS (SELECT su.user_id, min(p.CreationDate) AS first_post FROM posts p JOIN su ON p.OwnerUserId = su.user_id
       WHERE p.CreationDate >= su.signup GROUP BY 1)
SELECT segment, count(*) AS posters, avg((epoch_us(first_post) - epoch_us(signup)) / 3600000000.0) AS avg_hours_to_first_post
FROM su JOIN fp USING (user_id) GROUP BY segment
