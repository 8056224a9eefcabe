"""Training, persistence and scoring of probability-of-default models."""
