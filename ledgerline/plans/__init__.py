"""Composed jobs: whole batch runs, the warehouse load, reports and analyses."""
