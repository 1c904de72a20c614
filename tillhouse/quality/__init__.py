"""Data-quality checks and source drift detection for the loaded fact tables."""
