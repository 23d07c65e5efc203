"""Forecasting models: training, prediction and persistence."""
