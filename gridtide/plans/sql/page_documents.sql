-- Each demand page with its list of entries, which is null if the page is unreadable.
SELECT *,
       CASE WHEN json_type(document, '$.response.data') = 'ARRAY'
            THEN json_extract(document, '$.response.data[*]') END AS entries
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM demand_pages)
