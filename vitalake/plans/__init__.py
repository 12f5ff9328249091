"""Jobs that combine operators: curation, erasure, upkeep, and the named queries."""
