"""Forecasting models: scalers, the three regressors, training, persistence and scoring."""
