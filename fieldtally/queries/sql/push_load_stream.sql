-- uses: merged_submissions
SELECT * EXCLUDE (feed) FROM merged_submissions WHERE feed = 'push' AND writes > 0
