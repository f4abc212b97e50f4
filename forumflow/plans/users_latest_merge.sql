-- One row per user Id: its latest snapshot.
WITH cu AS (
    SELECT * FROM users
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST,
                                                   CASE WHEN regexp_full_match(trim(Reputation), '[+-]?[0-9]+') THEN TRY_CAST(trim(Reputation) AS BIGINT) END DESC NULLS LAST, Views DESC NULLS LAST,
                                                   Id DESC NULLS LAST, Reputation DESC NULLS LAST, CreationDate DESC NULLS LAST, DisplayName DESC NULLS LAST, LastAccessDate DESC NULLS LAST, AboutMe DESC NULLS LAST, Views DESC NULLS LAST, UpVotes DESC NULLS LAST, DownVotes DESC NULLS LAST, WebsiteUrl DESC NULLS LAST, Location DESC NULLS LAST, AccountId DESC NULLS LAST) = 1
)
SELECT Id, Reputation, timezone('UTC', CreationDate) AS CreationDate, DisplayName, timezone('UTC', LastAccessDate) AS LastAccessDate, decode(AboutMe) AS AboutMe, Views, UpVotes, DownVotes, WebsiteUrl, Location, AccountId FROM cu
