-- Distinct identified voters per post (exact).
SELECT PostId AS post_id, count(DISTINCT UserId) AS voters_estimate FROM votes WHERE UserId IS NOT NULL GROUP BY 1
