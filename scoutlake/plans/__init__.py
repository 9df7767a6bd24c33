"""Named jobs.  Each takes a session and the folder holding the tables (and
optional parameters) and returns a DataFrame; jobs with write steps also take
an output folder, defaulting to a fresh folder below the checkpoint root."""
