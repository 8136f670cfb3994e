"""Sources and sinks: the delivered feed, the warehouse tables and JDBC."""
