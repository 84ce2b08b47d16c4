"""Jobs composed from the operators: layers, reports, refresh, incremental, ratings."""
