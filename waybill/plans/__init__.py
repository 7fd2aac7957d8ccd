"""Multi-step batch jobs that write tables and files."""
