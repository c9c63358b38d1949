"""Column expressions shared by the jobs: text comparison, time arithmetic and the sales measures."""
