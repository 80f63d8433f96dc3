"""Data sources: exported tables, folders of alert files and the store."""
