"""What every job needs from the cluster: a session, shared folders and concurrent actions."""
