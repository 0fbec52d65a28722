"""Readers and writers: raw tables, cleaned series, requests, metrics files and prediction CSVs."""
