-- uses: series_dimension, calendar_days, demand_fact, prediction_accuracy, daily_accuracy
WITH tested (mart, column_name, must_be_unique, cells) AS (
    SELECT 'dim_balancing_authority', 'ba_code', true, list(ba_code) FROM series_dimension
    UNION ALL
    SELECT 'dim_calendar', 'date', true, list(date::VARCHAR) FROM calendar_days
    UNION ALL
    SELECT 'fct_demand', 'date', false, list(date::VARCHAR) FROM demand_fact
    UNION ALL
    SELECT 'fct_demand', 'ba_code', false, list(ba_code) FROM demand_fact
    UNION ALL
    SELECT 'fct_demand', 'demand_mwh', false, list(demand_mwh::VARCHAR) FROM demand_fact
    UNION ALL
    SELECT 'fct_prediction_accuracy', 'date', false, list(date::VARCHAR) FROM prediction_accuracy
    UNION ALL
    SELECT 'fct_prediction_accuracy', 'ba_code', false, list(ba_code) FROM prediction_accuracy
    UNION ALL
    SELECT 'agg_prediction_accuracy_daily', 'date', true, list(date::VARCHAR) FROM daily_accuracy
), tests AS (
    SELECT mart, column_name, 'not_null' AS test_name,
           coalesce(len(cells) - list_count(cells), 0) AS n_failures
    FROM tested
    UNION ALL
    SELECT mart, column_name, 'unique',
           coalesce(len([n FOR n IN map_values(list_histogram(cells)) IF n > 1]), 0)
    FROM tested
    WHERE must_be_unique
)
SELECT *, n_failures = 0 AS passed FROM tests
