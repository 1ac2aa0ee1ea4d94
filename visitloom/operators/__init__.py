"""DataFrame transformations: log repair, user features, and the skew-safe operators they are built on."""
