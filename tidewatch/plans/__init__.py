"""End-to-end jobs. Each takes a session and the folder holding the monitor's tables
and returns the job's result frame; nothing is collected to the driver."""
