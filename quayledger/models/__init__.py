"""Fitted models: seasonality, forecasts, elasticities, imputation, clustering and classification."""
