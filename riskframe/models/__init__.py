"""Feature encoding, MLlib random forests, validation and evaluation reports for binary targets."""
