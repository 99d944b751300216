"""Gradient-boosted fraud models on MLlib: encoding, early stopping, validation and storage."""
