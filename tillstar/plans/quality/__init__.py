"""Data quality checks, the pre-report validation gate, and remediation tools."""
