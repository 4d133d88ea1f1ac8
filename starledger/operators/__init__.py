"""DataFrame-to-DataFrame operators: star-schema builds, ranking, checks and reports."""
