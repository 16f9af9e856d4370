"""Jobs and table-level queries composed from the operators."""
