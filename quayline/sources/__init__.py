"""Readers for raw tables, landed CSV files and workbooks, and exchange-rate service responses."""
