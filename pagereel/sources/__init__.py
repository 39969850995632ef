"""Readers for the catalog API, input tables, file folders, landed pages, CSV and the genre lookup."""
