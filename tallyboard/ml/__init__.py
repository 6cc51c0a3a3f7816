"""Prediction and segmentation models, trained with Spark MLlib on features aggregated in Spark."""
