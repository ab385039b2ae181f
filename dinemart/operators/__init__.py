"""DataFrame transformations that are independent of storage paths. Iterative operators use scratch space."""
