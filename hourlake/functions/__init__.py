"""Column expressions shared by the jobs: time, geography, text and schema helpers."""
