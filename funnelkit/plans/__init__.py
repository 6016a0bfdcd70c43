"""End-to-end reports composed from the operators, and the jobs that run them."""
