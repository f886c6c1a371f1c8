"""Warehouse marts, audits and reports, implemented as DataFrame transformations."""
