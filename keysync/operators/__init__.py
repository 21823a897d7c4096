"""Table operators: prepare, compare, plan, apply, payload, state and reports."""
