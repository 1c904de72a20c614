"""Store performance: trends and rankings from the mart, and footfall from the door counters."""
