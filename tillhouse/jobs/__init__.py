"""Batch jobs that write to the warehouse. Each is safe to rerun if interrupted at any point."""
