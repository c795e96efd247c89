"""Plans: jobs that wire sources, operators and sinks together, and the whole audit run."""
