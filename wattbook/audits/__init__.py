"""Read-only checks on report files, loaded feeds and stored series."""
