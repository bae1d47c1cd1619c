"""Asset dimension and fact tables for the second production system, which has its own wells and ids."""
