"""Modelling jobs on event data: traffic forecasting, return visit prediction and bot detection."""
