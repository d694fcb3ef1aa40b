"""Sources and sinks: CSV, the landing zone, warehouse tables and JDBC."""
