"""Execution utilities shared by the operators: snapshots, skew-aware joins and iterative message passing."""
