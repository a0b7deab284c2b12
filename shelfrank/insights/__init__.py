"""Analyses for tuning the service: ranking behaviour, model comparison and traffic distribution."""
