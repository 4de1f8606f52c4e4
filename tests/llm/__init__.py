"""Tests for the training-data operators and their pipeline."""
