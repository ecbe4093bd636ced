"""DataFrame operators over log lines and the call table."""
