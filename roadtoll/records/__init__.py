"""DataFrame transformations for the crash tables."""
