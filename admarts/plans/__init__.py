"""Jobs: each function takes a session and the folder holding the raw tables
and returns the DataFrame the job produces."""
