-- uses: merged_submissions
SELECT * EXCLUDE (feed, writes) FROM merged_submissions WHERE feed = 'pull'
