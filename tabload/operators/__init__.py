"""DataFrame-to-DataFrame steps of the loader."""
