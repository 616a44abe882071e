"""Evaluating and blending predictions."""
