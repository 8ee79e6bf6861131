"""Generic key- and time-based DataFrame operators with no banking-specific logic."""
