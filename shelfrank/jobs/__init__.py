"""Batch jobs that read tables or landed files and write rankings, reports and derived tables."""
