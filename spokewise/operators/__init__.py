"""DataFrame-to-DataFrame building blocks of ingestion and the reports."""
