"""Scoring and segmentation models."""
