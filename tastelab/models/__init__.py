"""Classification and recommendation models."""
