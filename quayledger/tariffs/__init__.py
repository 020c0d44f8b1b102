"""Derive monthly rates per commodity from the tariff schedule and the surcharge crosswalk."""
