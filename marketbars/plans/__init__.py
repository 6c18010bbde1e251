"""End-to-end jobs. Each is idempotent and safe to rerun after a success or a crash."""
