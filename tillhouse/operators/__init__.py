"""DataFrame operators that Spark lacks, or whose built-in versions process a group in one task."""
