"""Multi-step jobs that write to a target. Each is safe to rerun after an interruption."""
