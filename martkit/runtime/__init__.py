"""Spark runtime utilities shared by all layers: sessions, size estimates and scratch storage."""
