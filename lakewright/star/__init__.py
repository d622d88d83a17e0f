"""Retail star schema definition and builders for its dimension and fact tables."""
