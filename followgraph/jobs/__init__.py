"""Batch jobs run by the CLI. Each reads from and writes to directories."""
