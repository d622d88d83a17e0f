"""Retail reports and audits, implemented as DataFrame transformations that publish no tables."""
