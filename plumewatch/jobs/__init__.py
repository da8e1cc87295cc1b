"""End-to-end alerting jobs that read raw text lines and write alerts and reports."""
