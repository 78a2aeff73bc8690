"""Batch jobs that write outputs. Each can be interrupted at any point and safely rerun."""
