"""DataFrame transformations that enrich and clean raw events."""
