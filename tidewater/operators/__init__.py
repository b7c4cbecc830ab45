"""Reusable DataFrame operators: ranking, joins, reshaping, sampling, features, checks, training."""
