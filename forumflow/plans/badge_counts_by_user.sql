-- Per badge holder: badges by class, distinct names and tag-based badges.
WITH b AS (SELECT DISTINCT ON (Id) * FROM badges)
SELECT UserId AS user_id, count(*) FILTER (WHERE Class = 1) AS gold, count(*) FILTER (WHERE Class = 2) AS silver,
       count(*) FILTER (WHERE Class = 3) AS bronze, count(DISTINCT Name) AS distinct_names,
       count(*) FILTER (WHERE TagBased = 1) AS tag_based
FROM b GROUP BY 1
