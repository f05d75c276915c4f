-- uses: prediction_accuracy
SELECT request_id, ba_code, date, predicted_demand_mwh, actual_demand_mwh
FROM lookup_requests JOIN prediction_accuracy USING (ba_code)
WHERE route = 'accuracy' AND date >= DATE '2025-04-06'
