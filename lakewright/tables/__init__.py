"""Named Parquet tables: writes, merges, views, versions and file layout."""
