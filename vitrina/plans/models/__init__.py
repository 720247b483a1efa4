"""Forecasting, regression and clustering models."""
