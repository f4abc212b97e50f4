-- One row per post Id: its latest version (ties settled by the greatest row,
-- column by column), with the integer type.
WITH cur AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
                                                   Score DESC NULLS LAST, ViewCount DESC NULLS LAST,
                                                   Id DESC NULLS LAST, PostTypeId DESC NULLS LAST, AcceptedAnswerId DESC NULLS LAST, CreationDate DESC NULLS LAST, Score DESC NULLS LAST, ViewCount DESC NULLS LAST, Body DESC NULLS LAST, OwnerUserId DESC NULLS LAST, OwnerDisplayName DESC NULLS LAST, LastEditorUserId DESC NULLS LAST, LastEditorDisplayName DESC NULLS LAST, LastEditDate DESC NULLS LAST, LastActivityDate DESC NULLS LAST, Title DESC NULLS LAST, Tags DESC NULLS LAST, AnswerCount DESC NULLS LAST, CommentCount DESC NULLS LAST, FavoriteCount DESC NULLS LAST, ContentLicense DESC NULLS LAST, ParentId DESC NULLS LAST, CommunityOwnedDate DESC NULLS LAST, ClosedDate DESC NULLS LAST) = 1
)
SELECT Id, PostTypeId, AcceptedAnswerId, timezone('UTC', CreationDate) AS CreationDate, Score, ViewCount, decode(Body) AS Body, OwnerUserId, OwnerDisplayName, LastEditorUserId, LastEditorDisplayName, timezone('UTC', LastEditDate) AS LastEditDate, timezone('UTC', LastActivityDate) AS LastActivityDate, Title, Tags, AnswerCount, CommentCount, FavoriteCount, ContentLicense, decode(ParentId) AS ParentId, timezone('UTC', CommunityOwnedDate) AS CommunityOwnedDate, timezone('UTC', ClosedDate) AS ClosedDate, CASE WHEN regexp_full_match(trim(PostTypeId), '[+-]?[0-9]+') THEN TRY_CAST(trim(PostTypeId) AS INTEGER) END AS post_type_id FROM cur
