"""Prediction, forecasting and clustering models."""
