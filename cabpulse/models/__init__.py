"""Estimates and machine learning models: forecasts, risk scores, clusters and device tracks."""
