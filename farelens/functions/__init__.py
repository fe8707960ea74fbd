"""Column expressions shared by the jobs: text cleaning, calendar, geography, ids."""
