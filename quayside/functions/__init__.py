"""Column expressions shared by the jobs: JSON access and time conversion."""
