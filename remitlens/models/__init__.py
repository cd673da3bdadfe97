"""Models trained on payment data."""
