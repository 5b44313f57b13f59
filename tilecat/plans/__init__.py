"""Plans: the archive's jobs, each a function of a session and the folder of input tables."""
