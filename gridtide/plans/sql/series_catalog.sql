SELECT ba_code, ba_name, row_number() OVER (ORDER BY lower(ba_name) NULLS LAST, ba_code) AS position
FROM balancing_authorities
