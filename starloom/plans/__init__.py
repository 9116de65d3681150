"""Composed jobs: the warehouse load, reports, OLAP operations, audits and repairs."""
