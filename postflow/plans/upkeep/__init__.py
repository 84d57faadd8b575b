"""Maintenance jobs for collections, topics and derived tables."""
