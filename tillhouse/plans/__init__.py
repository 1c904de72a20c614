"""DataFrame transformations that build the store report from fact tables without writing data."""
