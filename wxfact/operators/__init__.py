"""DataFrame operators: staging, fact building, reports, quality checks and analytics."""
