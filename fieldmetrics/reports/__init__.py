"""Reports that take a warehouse or prepared observations and return a DataFrame without writing any tables."""
