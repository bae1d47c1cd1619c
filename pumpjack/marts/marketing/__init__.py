"""Gas plant statements and commodity prices."""
