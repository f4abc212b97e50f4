-- Users row for row with AboutMe decoded.
SELECT Id, Reputation, timezone('UTC', CreationDate) AS CreationDate, DisplayName, timezone('UTC', LastAccessDate) AS LastAccessDate,
       decode(AboutMe) AS AboutMe, Views, UpVotes, DownVotes, WebsiteUrl, Location, AccountId FROM users
