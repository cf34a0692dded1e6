"""Jobs that process order lines and returns."""
