"""Batch jobs and reports for the establishment directory."""
