"""DataFrame operators: cleaning, spatial matching, effort, metrics and report assembly."""
