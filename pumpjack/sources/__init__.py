"""Raw replicated tables and the staging logic that prepares them for the marts."""
