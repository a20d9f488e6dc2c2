"""Data sources: tables, spreadsheets, uploads and the campaign service."""
