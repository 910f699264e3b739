"""The data lake: the raw CSV zone, the screened zones, delivered files and exports."""
