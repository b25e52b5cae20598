"""Preparation, training, tuning and scoring of the price models."""
