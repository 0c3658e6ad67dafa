"""DataFrame transformations for addresses and members."""
