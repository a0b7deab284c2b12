"""Execution utilities: size estimation, shared scratch storage and concurrent job branches."""
