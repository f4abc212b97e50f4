-- Post history rows with nanoseconds converted and text decoded.
SELECT Id, PostHistoryTypeId, PostId, RevisionGUID, make_timestamp((CreationDate - ((CreationDate % 1000) + 1000) % 1000) // 1000) AS CreationDate, UserId, decode(Text) AS Text,
       ContentLicense, Comment, UserDisplayName
FROM posthistory
