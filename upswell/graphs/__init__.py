"""Graph analytics over accounts, repos and forks."""
