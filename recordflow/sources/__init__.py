"""Sources and sinks: input tables, stored topics, text files and brokers."""
