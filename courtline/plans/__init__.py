"""Composite jobs: bulk loads, backfills and evaluation runs built from the operators."""
