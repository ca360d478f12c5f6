"""Domain-agnostic primitives that tolerate heavy data skew, such as one key with a third of all rows."""
