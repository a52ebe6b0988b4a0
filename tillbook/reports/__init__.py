"""Datasets derived from the model: dashboards, customer and sales analyses, and data quality reports."""
