"""Scoring, segmentation, embedding and forecasting models with distributed training and inference."""
