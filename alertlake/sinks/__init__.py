"""Output sinks for syslog lines."""
