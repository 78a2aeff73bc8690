"""Storage for job outputs and intermediate tables.

Data from earlier runs is never overwritten or deleted. New data is written to a new directory and
committed by creating a marker file, so a job can be interrupted at any point and safely rerun.
"""
