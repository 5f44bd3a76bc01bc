"""Writers for spreadsheet CSV and element-form XML."""
