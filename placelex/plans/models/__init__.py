"""Models trained on the listings."""
