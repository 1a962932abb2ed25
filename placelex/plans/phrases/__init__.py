"""Key phrase extraction per listing and across the corpus, and stop list maintenance."""
