"""DataFrame transformations for reconciliation. None depends on the current time or reads from a path."""
