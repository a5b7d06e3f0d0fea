"""DataFrame transformations from raw transactions to features, labels, profiles and reports."""
