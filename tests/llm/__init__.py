"""Tests for the training-data operators. All texts, pages and labels they generate are synthetic."""
