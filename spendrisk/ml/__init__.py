"""Training, scoring and evaluation with MLlib."""
