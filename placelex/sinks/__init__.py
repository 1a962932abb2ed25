"""Writers for rankings, documents, quarantined records and incrementally updated tables."""
