"""Plans for loading, validating, versioning and summarising the event listings table."""
