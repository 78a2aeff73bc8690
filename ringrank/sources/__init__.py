"""Readers for the input tables, stored models, snapshot extracts and SQL warehouses."""
