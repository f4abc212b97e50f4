-- Latest version of every post, streamed columns.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST) = 1
)
SELECT Id, PostTypeId, timezone('UTC', CreationDate) AS CreationDate, Score, ViewCount, OwnerUserId, timezone('UTC', LastActivityDate) AS LastActivityDate,
       Title, Tags, AnswerCount, CommentCount, timezone('UTC', ClosedDate) AS ClosedDate
FROM cur
