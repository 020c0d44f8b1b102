"""Multi-stage load plans with retry and restart support."""
