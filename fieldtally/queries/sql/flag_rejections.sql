-- uses: typed_submissions
SELECT form_id, submission_uuid, enumerator AS enumerator_id FROM typed_submissions WHERE review_status = 'rejected'
