"""DataFrame transformations over schedules and scoreboard documents."""
