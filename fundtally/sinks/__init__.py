"""Output sinks: versioned output folders, upserted tables and spreadsheet exports."""
