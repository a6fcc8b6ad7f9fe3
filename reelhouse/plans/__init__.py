"""Jobs: functions of (spark, root) that read the tables under ``root`` and
compose the operators into one lazy plan, returning the result DataFrame."""
