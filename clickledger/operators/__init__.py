"""DataFrame-to-DataFrame transformations. They never read or write user tables directly."""
