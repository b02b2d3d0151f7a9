"""Jobs that parse archived pages into rows."""
