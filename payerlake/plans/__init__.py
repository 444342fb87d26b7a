"""Warehouse jobs: landing to bronze, bronze to silver, the data quality gate, gold, and the audit trail."""
