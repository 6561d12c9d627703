"""Sources and sinks: checked log readers, the warehouse folder and the report store."""
