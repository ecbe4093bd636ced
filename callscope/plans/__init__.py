"""Composed jobs: preparation runs, dashboard start-up and per-request views."""
