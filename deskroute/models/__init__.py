"""Training and scoring for the ticket classifiers."""
