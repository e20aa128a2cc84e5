"""DataFrame transformations used as job steps."""
