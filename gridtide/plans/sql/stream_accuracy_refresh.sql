-- uses: daily_accuracy
SELECT * FROM daily_accuracy
