-- uses: page_entries
SELECT request_id, fetched_at, period, respondent, type, timezone, value
FROM page_entries
WHERE period IS NOT NULL AND respondent IS NOT NULL AND type IS NOT NULL
