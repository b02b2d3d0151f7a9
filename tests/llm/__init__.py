"""Tests for the training-data operators. All texts, labels and chat turns are synthetic."""
