"""Readers for raw inputs and job output tables."""
