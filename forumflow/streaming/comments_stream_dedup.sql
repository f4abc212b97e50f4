-- Comments once per Id with text decoded.
SELECT DISTINCT ON (Id) Id, PostId, Score, decode(Text) AS Text, timezone('UTC', CreationDate) AS CreationDate, UserId, UserDisplayName
FROM comments
