"""Writers for exporting data from the lakehouse."""
