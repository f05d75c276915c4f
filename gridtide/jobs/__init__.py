"""Jobs that keep a warehouse current. Each takes its run time as an argument and can be rerun."""
