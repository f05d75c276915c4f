"""A global gradient-boosted model for all series: encoding, training, forecasts and backtests."""
