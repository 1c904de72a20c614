"""Sketch- and sample-based estimates for frequent queries that tolerate approximate results."""
