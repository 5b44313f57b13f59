"""Sources: typed scans of the archive's tables."""
