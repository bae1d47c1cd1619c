"""Well performance metrics across production, finance, drilling and planning."""
