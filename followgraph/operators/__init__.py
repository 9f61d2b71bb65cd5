"""Graph and clustering algorithms implemented as DataFrame transformations."""
