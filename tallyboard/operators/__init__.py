"""Generic, skew-tolerant DataFrame operators that never require all rows for a key to fit in one task."""
