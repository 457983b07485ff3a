"""Readers that turn landed inputs (exports, pages, snapshot files) into typed DataFrames."""
