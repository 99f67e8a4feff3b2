"""Composed jobs: each reads a table folder and returns one result DataFrame."""
