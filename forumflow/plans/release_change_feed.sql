-- Posts that differ between the release before October 2023 and the one after.
WITH first_versions AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY Id ORDER BY
        LastActivityDate ASC NULLS FIRST, Score ASC NULLS FIRST, ViewCount ASC NULLS FIRST, Id ASC NULLS
        FIRST, PostTypeId ASC NULLS FIRST, AcceptedAnswerId ASC NULLS FIRST, CreationDate ASC NULLS FIRST,
        Score ASC NULLS FIRST, ViewCount ASC NULLS FIRST, Body ASC NULLS FIRST, OwnerUserId ASC NULLS FIRST,
        OwnerDisplayName ASC NULLS FIRST, LastEditorUserId ASC NULLS FIRST, LastEditorDisplayName ASC NULLS
        FIRST, LastEditDate ASC NULLS FIRST, LastActivityDate ASC NULLS FIRST, Title ASC NULLS FIRST, Tags ASC
        NULLS FIRST, AnswerCount ASC NULLS FIRST, CommentCount ASC NULLS FIRST, FavoriteCount ASC NULLS FIRST,
        ContentLicense ASC NULLS FIRST, ParentId ASC NULLS FIRST, CommunityOwnedDate ASC NULLS FIRST,
        ClosedDate ASC NULLS FIRST) = 1
), last_versions AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY Id ORDER BY
        LastActivityDate DESC NULLS LAST, Score DESC NULLS LAST, ViewCount DESC NULLS LAST, Id DESC NULLS
        LAST, PostTypeId DESC NULLS LAST, AcceptedAnswerId DESC NULLS LAST, CreationDate DESC NULLS LAST,
        Score DESC NULLS LAST, ViewCount DESC NULLS LAST, Body DESC NULLS LAST, OwnerUserId DESC NULLS LAST,
        OwnerDisplayName DESC NULLS LAST, LastEditorUserId DESC NULLS LAST, LastEditorDisplayName DESC NULLS
        LAST, LastEditDate DESC NULLS LAST, LastActivityDate DESC NULLS LAST, Title DESC NULLS LAST, Tags DESC
        NULLS LAST, AnswerCount DESC NULLS LAST, CommentCount DESC NULLS LAST, FavoriteCount DESC NULLS LAST,
        ContentLicense DESC NULLS LAST, ParentId DESC NULLS LAST, CommunityOwnedDate DESC NULLS LAST,
        ClosedDate DESC NULLS LAST) = 1
),
o AS (SELECT *, true AS there FROM first_versions WHERE CreationDate < TIMESTAMPTZ '2023-10-01 00:00:00+00'),
n AS (
    SELECT *, true AS there FROM last_versions WHERE NOT EXISTS (
        FROM votes WHERE PostId = last_versions.Id AND VoteTypeId = 10 AND votes.CreationDate >= TIMESTAMPTZ '2023-10-01 00:00:00+00')
),
compared AS (
    SELECT coalesce(o.Id, n.Id) AS post_id,
           CASE WHEN o.there IS NULL THEN 'insert' WHEN n.there IS NULL THEN 'delete' ELSE 'update' END AS change,
           list_filter([
           CASE WHEN o.Id IS DISTINCT FROM n.Id THEN 'Id' END,
           CASE WHEN o.PostTypeId IS DISTINCT FROM n.PostTypeId THEN 'PostTypeId' END,
           CASE WHEN o.AcceptedAnswerId IS DISTINCT FROM n.AcceptedAnswerId THEN 'AcceptedAnswerId' END,
           CASE WHEN o.CreationDate IS DISTINCT FROM n.CreationDate THEN 'CreationDate' END,
           CASE WHEN o.Score IS DISTINCT FROM n.Score THEN 'Score' END,
           CASE WHEN o.ViewCount IS DISTINCT FROM n.ViewCount THEN 'ViewCount' END,
           CASE WHEN o.Body IS DISTINCT FROM n.Body THEN 'Body' END,
           CASE WHEN o.OwnerUserId IS DISTINCT FROM n.OwnerUserId THEN 'OwnerUserId' END,
           CASE WHEN o.OwnerDisplayName IS DISTINCT FROM n.OwnerDisplayName THEN 'OwnerDisplayName' END,
           CASE WHEN o.LastEditorUserId IS DISTINCT FROM n.LastEditorUserId THEN 'LastEditorUserId' END,
           CASE WHEN o.LastEditorDisplayName IS DISTINCT FROM n.LastEditorDisplayName THEN 'LastEditorDisplayName' END,
           CASE WHEN o.LastEditDate IS DISTINCT FROM n.LastEditDate THEN 'LastEditDate' END,
           CASE WHEN o.LastActivityDate IS DISTINCT FROM n.LastActivityDate THEN 'LastActivityDate' END,
           CASE WHEN o.Title IS DISTINCT FROM n.Title THEN 'Title' END,
           CASE WHEN o.Tags IS DISTINCT FROM n.Tags THEN 'Tags' END,
           CASE WHEN o.AnswerCount IS DISTINCT FROM n.AnswerCount THEN 'AnswerCount' END,
           CASE WHEN o.CommentCount IS DISTINCT FROM n.CommentCount THEN 'CommentCount' END,
           CASE WHEN o.FavoriteCount IS DISTINCT FROM n.FavoriteCount THEN 'FavoriteCount' END,
           CASE WHEN o.ContentLicense IS DISTINCT FROM n.ContentLicense THEN 'ContentLicense' END,
           CASE WHEN o.ParentId IS DISTINCT FROM n.ParentId THEN 'ParentId' END,
           CASE WHEN o.CommunityOwnedDate IS DISTINCT FROM n.CommunityOwnedDate THEN 'CommunityOwnedDate' END,
           CASE WHEN o.ClosedDate IS DISTINCT FROM n.ClosedDate THEN 'ClosedDate' END
           ], lambda c: c IS NOT NULL) AS changed
    FROM o FULL JOIN n ON o.Id = n.Id
)
SELECT post_id, change, CASE WHEN change = 'update' THEN changed END AS changed_columns
FROM compared WHERE change <> 'update' OR len(changed) > 0
