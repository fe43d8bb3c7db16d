"""Ingest user-uploaded files: daily flash reports (CSV) and commitment workbooks (XLSX)."""
