"""Parse and clean raw payment records. Invalid rows are flagged, never dropped."""
