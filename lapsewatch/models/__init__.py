"""Spark ML models for prediction, segmentation and outlier detection."""
