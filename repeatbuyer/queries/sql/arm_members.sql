-- The customers who are in exactly one arm of a campaign.
SELECT campaign_id, customer_id, min(arm) AS arm
FROM campaign_assignments
WHERE customer_id IS NOT NULL AND arm IN ('treatment', 'control')
GROUP BY campaign_id, customer_id
HAVING count(DISTINCT arm) = 1
