"""Query plans for the tables in participant reports, computed for the whole cohort at once."""
