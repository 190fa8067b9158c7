"""DataFrame transformations for comments, threads, stored groups and communities."""
