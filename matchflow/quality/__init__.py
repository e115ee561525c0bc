"""Data quality checks for landed files, source documents and warehouse tables."""
