"""DataFrame transformations that never modify stored tables or read the system clock."""
