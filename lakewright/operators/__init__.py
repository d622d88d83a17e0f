"""Generic DataFrame transformations, independent of any business schema."""
