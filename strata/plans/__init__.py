"""Jobs: the daily load and its parts, reports over the layers, scheduler history checks."""
