"""Prediction, forecasting, segmentation and scoring models, fitted on aggregated orders."""
