"""Duty calculations and the impact of tariff changes on trade."""
