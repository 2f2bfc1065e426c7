"""Training, persistence, scoring and evaluation for the next-bar direction model."""
