"""Input tables, raw exports and spreadsheet workbooks."""
