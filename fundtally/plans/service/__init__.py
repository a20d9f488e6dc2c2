"""Jobs that fetch documents from the campaign service and merge them into the stored tables."""
