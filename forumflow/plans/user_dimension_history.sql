-- Every version of a user's profile and the period in which it held.
WITH versions AS (
    SELECT * FROM users
    QUALIFY row_number() OVER (PARTITION BY Id, LastAccessDate ORDER BY CASE WHEN regexp_full_match(trim(Reputation), '[+-]?[0-9]+') THEN TRY_CAST(trim(Reputation) AS BIGINT) END DESC NULLS LAST, Views DESC NULLS LAST,
                               Reputation DESC NULLS LAST, CreationDate DESC NULLS LAST, DisplayName DESC NULLS LAST, AboutMe DESC NULLS LAST, Views DESC NULLS LAST, UpVotes DESC NULLS LAST, DownVotes DESC NULLS LAST, WebsiteUrl DESC NULLS LAST, Location DESC NULLS LAST, AccountId DESC NULLS LAST) = 1
), periods AS (
    SELECT *, lead(LastAccessDate) OVER (PARTITION BY Id ORDER BY LastAccessDate) AS until FROM versions
)
SELECT Id, timezone('UTC', LastAccessDate) AS valid_from, timezone('UTC', until) AS valid_to, until IS NULL AS is_current,
       Reputation, timezone('UTC', CreationDate) AS CreationDate, DisplayName, decode(AboutMe) AS AboutMe, Views, UpVotes, DownVotes,
       WebsiteUrl, Location, AccountId
FROM periods
