-- uses: daily_accuracy
SELECT * REPLACE (strftime(date, '%Y-%m-%d') AS date) FROM daily_accuracy WHERE mape IS NOT NULL
