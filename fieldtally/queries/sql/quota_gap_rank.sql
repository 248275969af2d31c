-- uses: quota_vs_achievement
SELECT *, dense_rank() OVER (ORDER BY coalesce(remaining_to_quota, 0) DESC) AS quota_gap_rank
FROM (SELECT state_name, sum(remaining_to_quota)::BIGINT AS remaining_to_quota FROM quota_vs_achievement GROUP BY ALL)
