"""Prediction, segmentation and recommendation models trained on historical flights."""
