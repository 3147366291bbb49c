"""Warehouse jobs: conformance, dimension and fact loads, reports and models."""
