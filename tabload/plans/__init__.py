"""Jobs that read and write keyed tables."""
