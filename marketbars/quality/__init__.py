"""Data quality checks and audits. Each returns a report; jobs in ``plans`` handle any failures."""
