-- uses: response_days
SELECT * EXCLUDE (endpoint) FROM response_days WHERE endpoint = 'archive' AND date IS NOT NULL
