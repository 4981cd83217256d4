"""Schema-agnostic DataFrame operators: ranking, sampling, statistics, imputation, encoding, models."""
