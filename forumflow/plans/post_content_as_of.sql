-- Title, body and tags of each post at the start of 2020, from the latest event that set each.
WITH events AS (
    SELECT DISTINCT Id, PostId, CreationDate AS ns, Text, PostHistoryTypeId % 3 AS part FROM posthistory
    WHERE PostHistoryTypeId BETWEEN 1 AND 9 AND CreationDate <= epoch_us(TIMESTAMPTZ '2020-01-01 00:00:00+00') * 1000
), latest AS (
    SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY PostId, part ORDER BY ns DESC, Id DESC) = 1
)
SELECT PostId AS post_id, max(decode(Text)) FILTER (WHERE part = 1) AS title, max(decode(Text)) FILTER (WHERE part = 2) AS body,
       max(decode(Text)) FILTER (WHERE part = 0) AS tags, make_timestamp(max(ns) // 1000) AS last_changed
FROM latest GROUP BY PostId
