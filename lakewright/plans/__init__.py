"""End-to-end jobs, each a sequence of reads, transformations and table writes."""
