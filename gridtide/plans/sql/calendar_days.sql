-- The calendar, with US federal holidays on the days they are observed.
WITH days AS (
    SELECT CAST(range AS DATE) AS date
    FROM range(DATE '2015-01-01', DATE '2036-01-03', INTERVAL 1 DAY)
), legal AS (
    SELECT date,
           CASE WHEN strftime(date, '%m-%d') = '01-01' THEN 'New Year''s Day'
                WHEN strftime(date, '%m-%d') = '06-19' AND year(date) >= 2021
                    THEN 'Juneteenth National Independence Day'
                WHEN strftime(date, '%m-%d') = '07-04' THEN 'Independence Day'
                WHEN strftime(date, '%m-%d') = '11-11' THEN 'Veterans Day'
                WHEN strftime(date, '%m-%d') = '12-25' THEN 'Christmas Day'
                WHEN strftime(date, '%b %a') = 'May Mon' AND month(date + 7) = 6 THEN 'Memorial Day'
                ELSE CASE strftime(date, '%b %a ') || ((day(date) + 6) // 7)
                    WHEN 'Jan Mon 3' THEN 'Birthday of Martin Luther King, Jr.'
                    WHEN 'Feb Mon 3' THEN 'Washington''s Birthday'
                    WHEN 'Sep Mon 1' THEN 'Labor Day'
                    WHEN 'Oct Mon 2' THEN 'Columbus Day'
                    WHEN 'Nov Thu 4' THEN 'Thanksgiving Day' END
           END AS name
    FROM days
), observed AS (
    SELECT date + CASE isodow(date) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS date, name
    FROM legal
    WHERE name IS NOT NULL
)
SELECT date,
       CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
       CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend,
       CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year,
       coalesce(name, 'none') AS holiday_name,
       CAST(name IS NOT NULL AS INTEGER) AS is_holiday
FROM days LEFT JOIN observed USING (date)
WHERE date <= DATE '2035-12-31'
