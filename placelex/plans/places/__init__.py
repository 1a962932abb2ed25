"""Event location jobs: city name normalization, city backfill, venue resolution and hotspots."""
