-- uses: fetched_demand
SELECT * FROM fetched_demand
