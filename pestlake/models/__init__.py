"""Inspection models for prediction, forecasting, clustering and treatment effect estimation."""
