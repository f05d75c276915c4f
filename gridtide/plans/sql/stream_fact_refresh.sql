-- uses: demand_fact
SELECT * FROM demand_fact
