"""Batch jobs that change stored tables or publish files."""
