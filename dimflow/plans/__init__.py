"""Jobs that compose operators, sources and the run audit into complete loads."""
