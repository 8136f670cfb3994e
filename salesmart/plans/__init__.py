"""Composed jobs: staging, dimension and fact builds, loads, reports and profiles."""
