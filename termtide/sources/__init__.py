"""Sources and sinks: input files, input validation and warehouse tables."""
