"""Tests for the training-data operators. All texts, pages, addresses and numbers in them are synthetic."""
