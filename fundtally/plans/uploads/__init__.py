"""Jobs that validate, load and merge uploaded files, or build reports directly from them."""
