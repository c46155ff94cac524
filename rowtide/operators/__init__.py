"""DataFrame transformations for change logs and keyed tables."""
