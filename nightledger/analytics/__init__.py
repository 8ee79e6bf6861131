"""Reporting tables, exposure analysis, link analysis and sketches over the warehouse."""
