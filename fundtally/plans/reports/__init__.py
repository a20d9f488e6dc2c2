"""The eight standard fund reports and their supporting detail tables."""
