"""Sources and sinks: table readers, the EX-102 XML record scan, writers."""
