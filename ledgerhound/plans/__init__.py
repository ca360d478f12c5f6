"""Jobs that orchestrate operators, writes and checks. Each job is safe to interrupt and rerun."""
