"""Readers for the shop's source data: feed tables, CSV files and Excel workbooks."""
