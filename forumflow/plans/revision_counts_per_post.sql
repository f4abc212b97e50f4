-- Per post from its history: events, revisions, edits, editors and time span.
WITH h AS (SELECT DISTINCT ON (Id) * FROM posthistory)
SELECT PostId AS post_id, count(*) AS events, count(DISTINCT RevisionGUID) AS revisions,
       count(*) FILTER (WHERE PostHistoryTypeId IN (4, 5, 6)) AS edits,
       count(DISTINCT UserId) FILTER (WHERE PostHistoryTypeId IN (4, 5, 6)) AS editors,
       min(make_timestamp((CreationDate - ((CreationDate % 1000) + 1000) % 1000) // 1000)) AS first_event, max(make_timestamp((CreationDate - ((CreationDate % 1000) + 1000) % 1000) // 1000)) AS last_event
FROM h GROUP BY 1
