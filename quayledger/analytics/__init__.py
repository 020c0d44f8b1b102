"""Rankings, time series, sourcing and price analyses of monthly trade."""
