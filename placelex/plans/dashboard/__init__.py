"""Plans for publishing dashboard lists, serving lookups and computing lookup metrics."""
