"""Prediction, segmentation and forecasting models trained on historical deals and activities."""
